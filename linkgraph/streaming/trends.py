"""Searches per title and hour, counted while searches stream in.

Every micro-batch adds the searches it brings for the first time to a log
partitioned by day, so a search delivered twice counts once however late the
copy comes, and only the days of a batch are looked up.  An hour is closed
once a search arrives that is younger than its end by more than the allowed
delay.  Its counts are then given out; searches that still arrive for it go to
an output of their own.  Each output has a folder per micro-batch, which a
replayed batch rewrites from the same input, so restarts lose and double nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.keys import search_key
from linkgraph.plans.store import Store
from linkgraph.session import cut_lineage
from linkgraph.streaming.searches import SEARCH_ROW

HOUR = timedelta(hours=1)
COUNTS = "hour timestamp, title string, searches long"
LOG = "search_id long, hour timestamp, title string, batch long, day date"


def _stored(store: Store, table: str, schema: str, until: int | None = None) -> DataFrame:
    """All batches of an output, or those before ``until``; empty before the first."""
    root = store.table_root(table)
    path = store.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    if not path.getFileSystem(store.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return store.spark.createDataFrame([], schema)
    rows = store.spark.read.schema(schema).option("basePath", root).parquet(root)
    return rows if until is None else rows.where(F.col("batch") < until)


def _counts(searches: DataFrame) -> DataFrame:
    return searches.groupBy("hour", "title").agg(F.count(F.lit(1)).alias("searches"))


def _closed_until(store: Store, delay: timedelta, until: int | None = None) -> datetime:
    latest = _stored(store, "latest_search", "latest timestamp, batch long", until).agg(F.max("latest")).first()[0]
    return latest - delay if latest else datetime(1900, 1, 2)


def update_trends(batch: DataFrame, batch_id: int, store: Store, delay: timedelta = timedelta(days=1)) -> None:
    """Count one micro-batch of searches; null queries and those without a visible character don't count."""

    def write(table: str, rows: DataFrame, *partitions: str) -> None:
        writer = rows.write.mode("overwrite")
        (writer.partitionBy(*partitions) if partitions else writer).parquet(f"{store.table_root(table)}/batch={batch_id}")

    found = batch.select("search_id", F.date_trunc("hour", "searched_at").alias("hour"), search_key(F.col("query")).alias("title"), "searched_at")
    found = cut_lineage(found.where("title != ''").dropDuplicates(["search_id"]).withColumn("day", F.to_date("hour")))
    # A batch spans few days, and only their part of the log is read.
    days = [row["day"] for row in found.select("day").distinct().collect()]
    log = _stored(store, "searches", LOG, batch_id)
    new = cut_lineage(found.join(log.where(F.col("day").isin(days)), "search_id", "left_anti"))
    before = _closed_until(store, delay, batch_id)
    write("searches", new.select("search_id", "hour", "title", "day"), "day")
    write("latest_search", new.agg(F.max("searched_at").alias("latest")))
    after = max(before, _closed_until(store, delay))

    end = F.col("hour") + F.expr("interval 1 hour")
    write("late_searches", new.where(end <= before).select("search_id", "hour", "title"))
    closing = _stored(store, "searches", LOG, batch_id + 1).where(F.col("day").between((before - HOUR).date(), after.date()) & (end > before) & (end <= after))
    write("closed_hours", _counts(closing))


def search_trends(store: Store, delay: timedelta = timedelta(days=1)) -> DataFrame:
    """(hour, title, searches) so far: closed hours as given out, late searches added, and the hours still open."""
    until = _closed_until(store, delay)
    given = _stored(store, "closed_hours", COUNTS + ", batch long").drop("batch")
    late = _counts(_stored(store, "late_searches", "search_id long, hour timestamp, title string, batch long"))
    still_open = _stored(store, "searches", LOG).where((F.col("day") >= (until - HOUR).date()) & (F.col("hour") + F.expr("interval 1 hour") > until))
    every = given.unionByName(late).unionByName(_counts(still_open))
    return every.groupBy("hour", "title").agg(F.sum("searches").alias("searches"))


def run_trend_stream(spark: SparkSession, source: str, store: Store, checkpoint: str, files_per_batch: int = 1, available_now: bool = True):
    """Start counting searches from Parquet files arriving in ``source``."""
    searches = spark.readStream.schema(SEARCH_ROW).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source)
    writer = searches.writeStream.foreachBatch(lambda df, batch_id: update_trends(df, batch_id, store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
