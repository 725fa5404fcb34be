"""Bounded-memory estimates over the link corpus.

* distinct targets: HyperLogLog++ (``approx_count_distinct``), fixed memory
  per task whatever the number of targets;
* heaviest targets: Spark's frequent-items sketch (``approx_top_k``) with a
  fixed number of counters per task; estimates are off by a few times
  E / counters at most, where E is the total of all counts;
* edit-time quantiles: Spark's Greenwald-Khanna sketch (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators.links import link_edges

# HLL++ relative standard deviation; 0.005 keeps 2 sigma (95 %) under 1 %.
DISTINCT_RSD = 0.005
# Targets tracked per sketch; keeps the error of a count below 0.001 E.
TRACKED = 10000
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Greenwald-Khanna accuracy: rank error at most N / ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_targets(articles: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return link_edges(articles).agg(
        F.approx_count_distinct("link", rsd).cast("double").alias("distinct_targets")
    )


def approx_top_link_targets(articles: DataFrame, k: int = 10, tracked: int = TRACKED) -> DataFrame:
    """The k targets with the largest estimated counts, in one pass over the links."""
    top = link_edges(articles).agg(F.expr(f"approx_top_k(link, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.inline("top").alias("link", "in_degree"))


def approx_edit_age_quantiles(articles: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(p, time_stamp) for fixed quantiles of articles' last-edit times."""
    dated = articles.where(F.col("time_stamp").isNotNull())
    est = dated.agg(F.percentile_approx("time_stamp", list(QUANTILES), accuracy).alias("q"))
    return est.select(
        F.posexplode("q").alias("i", "time_stamp")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"), "time_stamp"
    )
