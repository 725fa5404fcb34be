"""Bounded samples of labelled documents, on which classifiers are trained."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, label: str, per_label: int, labels: DataFrame | None = None) -> pa.Table:
    """The rows of :func:`labelled_rows`, in the order of ``place``, ``label`` and ``text``."""
    return labelled_rows(docs, label, per_label, labels).orderBy("place", label, "text").select("text", label).toArrow()


def labelled_rows(docs: DataFrame, label: str, per_label: int, labels: DataFrame | None = None) -> DataFrame:
    """At most ``per_label`` rows of every non-null ``label``: ``text``, ``label`` and ``place``, a hash to put them in a fixed order.

    The label is a column of ``docs``, or of ``labels``, which names documents
    by ``doc_id``.  Rows are chosen by a hash of ``doc_id``, so the choice does not
    depend on partitioning.  Ids are chosen first, without any text; then the
    few chosen ids go to the documents, so texts are read but never shuffled.
    """
    keys = ["doc_id", label] if labels is None else ["doc_id"]
    known = docs.select(keys) if labels is None else labels.select("doc_id", label).join(docs.select("doc_id"), "doc_id", "left_semi")
    known = known.filter(F.col(label).isNotNull()).select("doc_id", label, F.xxhash64("doc_id").alias("order"))
    # Hashes below this bound are about twice as many as needed; only their ids are put in order.
    bound = F.least(F.lit(1.0), 2 * per_label / F.count("*")) * 2.0**64 - 2.0**63
    bounds = known.groupBy(label).agg(bound.alias("bound"))
    order = Window.partitionBy(label).orderBy("order", "doc_id")
    near = known.join(bounds, label).filter(F.col("order").cast("double") <= F.col("bound"))
    chosen = near.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label).select("doc_id", label).distinct().toArrow()
    ids = docs.sparkSession.createDataFrame(chosen)
    return docs.select("text", *keys).join(F.broadcast(ids), keys).select("text", label, F.xxhash64("doc_id").alias("place"))
