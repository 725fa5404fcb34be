"""Operators over article link sets: edges, counts, tokens, previews.

Inputs are current articles (:func:`linkgraph.operators.pages.current_articles`):
one row per article with a sorted, distinct ``links`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import link_tokens
from linkgraph.operators.pages import CURRENT_ARTICLES_SQL

PERMALINK_BASE = "https://lorawiki.example/?curid="


def link_edges(articles: DataFrame) -> DataFrame:
    """One (page_id, page_title, link) row per article and distinct target.

    ``explode_outer`` plus a null filter keeps the link array from being
    evaluated twice (``explode`` makes Catalyst add a size filter that would
    recompute it); targets are never null, so the filter only drops articles
    without links.
    """
    return (
        articles.select("page_id", "page_title", F.explode_outer("links").alias("link"))
        .where(F.col("link").isNotNull())
    )


def link_counts(articles: DataFrame) -> DataFrame:
    """(link, in_degree): number of articles linking to each target string.

    A plain grouped count: the partial (map-side) aggregate collapses heavily
    linked targets before the shuffle, so skewed targets cost nothing extra.
    """
    return (
        link_edges(articles)
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("in_degree"))
    )


def out_degree(articles: DataFrame) -> DataFrame:
    return articles.select("page_id", "out_degree")


def extract_links(articles: DataFrame) -> DataFrame:
    return articles.select("page_id", "links")


def top_link_targets(articles: DataFrame, k: int = 10) -> DataFrame:
    """The k most linked-to target strings, ties broken by the string."""
    ranked = link_counts(articles).orderBy(F.desc("in_degree"), F.asc("link")).limit(k)
    return with_rank(ranked, [F.desc("in_degree"), F.asc("link")]).select(
        "rank", "link", "in_degree"
    )


def with_rank(limited: DataFrame, order) -> DataFrame:
    """Number the rows of an already-limited result 1..n in ``order``.

    Only used after a ``limit``: the unpartitioned window then sees at most
    the limit's rows.
    """
    return limited.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def link_preview(articles: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` links, code-point order, joined by ', '."""
    return articles.select(
        "page_id", F.array_join(F.slice("links", 1, limit), ", ").alias("preview")
    )


def permalink(page_id_col, base: str = PERMALINK_BASE):
    return F.concat(F.lit(base), page_id_col.cast("string"))


def page_permalinks(articles: DataFrame, base: str = PERMALINK_BASE) -> DataFrame:
    return articles.select("page_id", "page_title", permalink(F.col("page_id"), base).alias("permalink"))


def token_columns() -> dict:
    """Per-row columns that :func:`link_token_rows` and :func:`token_counts` need."""
    return {"tokens": link_tokens(F.col("text"))}


def link_token_rows(articles: DataFrame) -> DataFrame:
    """(page_id, ordinal, token) for every raw ``[[...]]`` token in text order.

    ``articles`` carries a ``tokens`` column (see :func:`token_columns`),
    extracted per row before deduplication so that text is never shuffled.
    """
    return articles.select(
        "page_id", F.posexplode("tokens").alias("pos", "token")
    ).select("page_id", (F.col("pos") + 1).cast("int").alias("ordinal"), "token")


def token_counts(articles: DataFrame) -> DataFrame:
    """(link, occurrences): every raw token, repeats within an article counted."""
    return (
        articles.select(F.explode("tokens").alias("link"))
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------

EXTRACT_LINKS_SQL = CURRENT_ARTICLES_SQL + "\nSELECT page_id, links FROM articles"
OUT_DEGREE_SQL = CURRENT_ARTICLES_SQL + "\nSELECT page_id, out_degree FROM articles"
TITLE_LOOKUP_SQL = CURRENT_ARTICLES_SQL + "\nSELECT page_id AS link_id, page_title FROM articles"
EDGES_SQL = ",\nedges AS (SELECT page_id, page_title, unnest(links) AS link FROM articles)"
LINK_EDGES_SQL = CURRENT_ARTICLES_SQL + EDGES_SQL + "\nSELECT page_id, page_title, link FROM edges"
COUNTS_SQL = EDGES_SQL + ",\ncounts AS (SELECT link, count(*) AS in_degree FROM edges GROUP BY link)"
LINK_COUNTS_SQL = CURRENT_ARTICLES_SQL + COUNTS_SQL + "\nSELECT link, in_degree FROM counts"
TOP_LINK_TARGETS_SQL = (
    CURRENT_ARTICLES_SQL
    + COUNTS_SQL
    + """
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, link) AS INTEGER) AS rank, link, in_degree
FROM counts ORDER BY in_degree DESC, link LIMIT 10"""
)
LINK_PREVIEW_SQL = (
    CURRENT_ARTICLES_SQL + "\nSELECT page_id, array_to_string(links[1:100], ', ') AS preview FROM articles"
)
PAGE_PERMALINKS_SQL = (
    CURRENT_ARTICLES_SQL
    + "\nSELECT page_id, page_title, 'https://lorawiki.example/?curid=' || CAST(page_id AS VARCHAR) AS permalink FROM articles"
)
TOKENS_SQL = r""",
tokens AS (
  SELECT page_id, CAST(generate_subscripts(t, 1) AS INTEGER) AS ordinal, unnest(t) AS token
  FROM (SELECT page_id, regexp_extract_all(coalesce("text", ''), '\[\[[^\[\]]+\]\]') AS t FROM articles))"""
EXTRACT_LINK_TOKENS_SQL = CURRENT_ARTICLES_SQL + TOKENS_SQL + "\nSELECT page_id, ordinal, token FROM tokens"
TOKEN_COUNTS_SQL = (
    CURRENT_ARTICLES_SQL + TOKENS_SQL + "\nSELECT token AS link, count(*) AS occurrences FROM tokens GROUP BY token"
)
