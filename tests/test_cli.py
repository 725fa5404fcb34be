"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from tables_support import data_dir
from linkgraph.__main__ import job_names, main


def test_cli_writes_result(spark, scratch_dir):
    assert "stale_popular_pages" in job_names() and "_raw" not in job_names()
    out = scratch_dir + "/top"
    main(["stale_popular_pages", data_dir("sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "page_id", "page_title", "time_stamp", "out_degree", "in_degree"]
    assert written.count() > 0
