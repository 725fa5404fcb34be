"""Run one named job from the command line and store its result as Parquet.

    python -m linkgraph stale_popular_pages /data/tables --output /data/out/top
    python -m linkgraph stale_popular_pages /data/tables --start 2010-01-01 --end 2015-01-01 --show 20
    python -m linkgraph load_dump_files "/data/dumps/*.bz2" --store /data/wiki
    spark-submit --py-files linkgraph.zip linkgraph/__main__.py link_counts s3a://dumps/tables --output s3a://out/counts

The input folder holds the tables as ``<name>.parquet`` (``load_dump_files``:
the XML shards).  ``--show`` prints the first rows instead of (or as well as)
writing them.  ``--start``, ``--end`` and ``--store`` are for jobs that take a
date range or store tables.
"""

from __future__ import annotations

import argparse
import inspect

from linkgraph import jobs
from linkgraph.plans.store import Store
from linkgraph.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m linkgraph", description="Run a link-graph job.")
    parser.add_argument("job", choices=job_names(), metavar="JOB", help="job name, e.g. stale_popular_pages")
    parser.add_argument("base", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="folder to write the result to (Parquet, replaced)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared checkpoint folder, when the cluster names none")
    parser.add_argument("--start", help="first day of the date range, YYYY-MM-DD")
    parser.add_argument("--end", help="end of the date range (its midnight), YYYY-MM-DD")
    parser.add_argument("--store", help="folder that keeps the tables a loading job stores")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: getattr(args, name) for name in ("start", "end", "store") if getattr(args, name) is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")

    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(f"linkgraph-{args.job}", master=args.master, conf=conf)
    if "store" in options:
        options["store"] = Store(spark, args.store)
    result = job(spark, args.base, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
