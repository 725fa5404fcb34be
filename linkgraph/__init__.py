"""Link-graph and content-freshness analytics for wiki dumps, on Spark.

The package answers one question at scale: which articles are heavily linked
to but have not been edited for a long time?  It reads dump page rows (from
Parquet, or from XML shards with :mod:`linkgraph.sources.xml`), keeps the
newest version of every page, extracts wikitext links with built-in Spark
expressions, and derives degrees, reports and histories from them.

Layout:

* :mod:`linkgraph.functions` - column expressions (link rules, time parsing, keys).
* :mod:`linkgraph.sources` - readers and writers (Parquet, XML, JDBC).
* :mod:`linkgraph.operators` - DataFrame -> DataFrame building blocks.
* :mod:`linkgraph.plans` - multi-step batch jobs that store tables.
* :mod:`linkgraph.streaming` - Structured Streaming versions of the loads.
* :mod:`linkgraph.jobs` - one function per named query, taking ``(spark, base)``.
"""

from linkgraph.session import build_session, checkpoint_dir, ensure_utc

__all__ = ["build_session", "checkpoint_dir", "ensure_utc"]
