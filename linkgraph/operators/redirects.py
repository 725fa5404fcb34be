"""Redirect pages: where they point, and where chains of them end.

Chains are resolved by pointer doubling over namespace-0 titles: every
redirect title starts pointing at its target title, and each round replaces
a pointer to another redirect by that redirect's current pointer, adding its
hop count.  A chain of length n resolves in about log2(n) rounds of one join
each, however long it is; a chain still pending after enough rounds to cover
every redirect must loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.operators.pages import CURRENT_PAGES_SQL
from linkgraph.session import checkpoint_dir, cut_lineage


def _title_owners(pages: DataFrame) -> DataFrame:
    """Namespace-0 titles with the page that owns each (smallest id wins)."""
    ns0 = pages.where(F.col("ns") == 0)
    window = Window.partitionBy("page_title").orderBy("page_id")
    return (
        ns0.withColumn("_n", F.row_number().over(window))
        .where(F.col("_n") == 1)
        .select(
            F.col("page_title").alias("title"),
            F.col("page_id").alias("owner_id"),
            F.col("is_redirect").alias("owner_is_redirect"),
            F.col("redirect_title").alias("owner_target"),
        )
    )


def redirect_map(pages: DataFrame) -> DataFrame:
    """Every current redirect (any namespace) with its target and target article."""
    targets = (
        pages.where((F.col("ns") == 0) & ~F.col("is_redirect"))
        .groupBy(F.col("page_title").alias("target_title"))
        .agg(F.min("page_id").alias("target_page_id"))
    )
    redirects = pages.where(F.col("is_redirect")).select(
        "page_id", "page_title", F.col("redirect_title").alias("target")
    )
    return redirects.join(targets, redirects["target"] == targets["target_title"], "left").select(
        "page_id", "page_title", "target", "target_page_id"
    )


def resolve_redirect_chains(pages: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(page_id, page_title, final_page_id, hops) for every namespace-0 redirect.

    hops counts the redirects passed, the starting one included.  Null
    target, a target naming no page, or a loop give null final_page_id and
    hops.
    """
    owners = _title_owners(pages)
    spark = pages.sparkSession
    checkpoint_dir(spark)

    # State per redirect-owned title: where its chain points now and how many
    # redirects it has passed; status: 'done' (ptr_id is the article), 'broken', or 'open'.
    redirects = owners.where(F.col("owner_is_redirect")).select(
        "title", F.col("owner_target").alias("ptr"), F.lit(1).cast("long").alias("hops")
    )
    lookup = owners.select(
        F.col("title").alias("l_title"),
        F.col("owner_id").alias("l_id"),
        F.col("owner_is_redirect").alias("l_redirect"),
    )
    state = cut_lineage(
        redirects.join(lookup, redirects["ptr"] == lookup["l_title"], "left")
        .select(
            "title",
            "ptr",
            "hops",
            F.when(F.col("l_id").isNull(), F.lit("broken"))
            .when(~F.col("l_redirect"), F.lit("done"))
            .otherwise(F.lit("open"))
            .alias("status"),
            F.when(~F.col("l_redirect"), F.col("l_id")).alias("final_id"),
        )
    )
    total = state.count()
    rounds = max_rounds if max_rounds is not None else max(1, math.ceil(math.log2(max(total, 2)))) + 2
    for _ in range(rounds):
        if state.where(F.col("status") == "open").limit(1).count() == 0:
            break
        nxt = state.select(
            F.col("title").alias("n_title"),
            F.col("ptr").alias("n_ptr"),
            F.col("hops").alias("n_hops"),
            F.col("status").alias("n_status"),
            F.col("final_id").alias("n_final"),
        )
        # An open title points at another redirect title: jump to that title's
        # pointer and inherit its outcome when it is settled.
        joined = state.join(nxt, (state["status"] == "open") & (state["ptr"] == nxt["n_title"]), "left")
        state = cut_lineage(joined.select(
            "title",
            F.when(F.col("status") == "open", F.col("n_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(F.col("status") == "open", F.col("hops") + F.col("n_hops")).otherwise(F.col("hops")).alias("hops"),
            F.when(F.col("status") == "open", F.col("n_status")).otherwise(F.col("status")).alias("status"),
            F.when(F.col("status") == "open", F.col("n_final")).otherwise(F.col("final_id")).alias("final_id"),
        ))

    settled = state.select(
        "title",
        F.when(F.col("status") == "done", F.col("final_id")).alias("t_final"),
        F.when(F.col("status") == "done", F.col("hops")).alias("t_hops"),
    )
    # Each redirect page starts at its own target title.
    starts = pages.where((F.col("ns") == 0) & F.col("is_redirect")).select(
        "page_id", "page_title", F.col("redirect_title").alias("start")
    )
    with_owner = starts.join(lookup, starts["start"] == lookup["l_title"], "left")
    resolved = with_owner.join(settled, with_owner["start"] == settled["title"], "left")
    return resolved.select(
        "page_id",
        "page_title",
        F.when(F.col("l_id").isNull(), F.lit(None).cast("bigint"))
        .when(~F.col("l_redirect"), F.col("l_id"))
        .otherwise(F.col("t_final"))
        .alias("final_page_id"),
        F.when(F.col("l_id").isNull(), F.lit(None).cast("int"))
        .when(~F.col("l_redirect"), F.lit(1))
        .otherwise(F.col("t_hops") + 1)
        .cast("int")
        .alias("hops"),
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------

REDIRECT_MAP_SQL = (
    CURRENT_PAGES_SQL
    + """
SELECT r.page_id, r.page_title, r.redirect_title AS target,
  (SELECT min(a.page_id) FROM current_pages a WHERE a.ns = 0 AND NOT a.is_redirect AND a.page_title = r.redirect_title) AS target_page_id
FROM current_pages r WHERE r.is_redirect"""
)
