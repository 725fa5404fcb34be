"""Joins with a lookup table when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, keys: list[str], share: float = 0.001) -> DataFrame:
    """The keys that hold more than ``share`` of ``rows``: at most 1 / ``share`` of them."""
    least = rows.count() * share
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select(*keys, F.lit(True).alias("hot"))


def join_lookup(rows: DataFrame, lookup: DataFrame, keys: list[str], hot: DataFrame, spread_by: str, how: str = "inner", copies: int = 64) -> DataFrame:
    """Join ``rows`` with ``lookup`` on ``keys``, dealing the rows of each hot key over ``copies`` groups.

    Only the lookup rows of hot keys are copied.  ``hot`` comes from
    :func:`hot_keys`, whose bound makes it safe to broadcast.  Rows with a null
    key match nothing and are dealt out too.
    """
    hot = F.broadcast(hot)
    anywhere = F.col("hot").isNotNull()
    for key in keys:
        anywhere = anywhere | F.col(key).isNull()
    salt = F.when(anywhere, F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int")).otherwise(0)
    salts = F.when(F.col("hot").isNotNull(), F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(hot, keys, "left").withColumn("salt", salt).drop("hot")
    copied = lookup.join(hot, keys, "left").withColumn("salt", F.explode(salts)).drop("hot")
    return dealt.join(copied, [*keys, "salt"], how).drop("salt")
