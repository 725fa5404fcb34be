"""Answering dashboard title searches as they stream in.

The degree table is static while searches stream: it is reduced once to one
row per title (smallest page id) and stored, and every micro-batch joins
against that stored lookup.  Repeated deliveries of a search are dropped by
Spark's streaming deduplication on ``search_id``, whose state is kept in the
checkpoint, so a late repeat is still recognised after a restart; the file
sink commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkgraph.operators.reports import first_by_title

SEARCH_ROW = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("query", T.StringType()),
    ]
)


def title_lookup_table(degrees: DataFrame, path: str) -> DataFrame:
    """Store (title, page_id, in_degree) with one row per title; return it read back."""
    lookup = first_by_title(degrees).select(
        F.col("page_title").alias("match_title"), "page_id", "in_degree"
    )
    lookup.write.mode("overwrite").parquet(path)
    return degrees.sparkSession.read.parquet(path)


def answer_stream(searches: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deduplicated searches joined with the title lookup (left outer)."""
    unique = searches.dropDuplicates(["search_id"])
    joined = unique.join(lookup, unique["query"] == lookup["match_title"], "left")
    return joined.select("search_id", "searched_at", "query", "page_id", "in_degree")


def run_search_stream(
    spark: SparkSession,
    source: str,
    lookup_path: str,
    output: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
):
    """Start answering searches from Parquet files arriving in ``source``."""
    searches = spark.readStream.schema(SEARCH_ROW).option("maxFilesPerTrigger", str(files_per_batch)).parquet(source)
    answers = answer_stream(searches, spark.read.parquet(lookup_path))
    writer = (
        answers.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
