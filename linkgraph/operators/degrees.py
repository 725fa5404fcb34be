"""Incoming-link degrees and the link-graph views built on them.

The incoming degree of an article is the number of articles whose link set
contains its exact title.  It is computed aggregate-first: edges are counted
per target string (a partial aggregate absorbs heavily linked targets before
the shuffle) and only then joined to articles by title, one row per target.
Joining raw edges to titles first would send every edge of a popular target
to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.keys import title_key
from linkgraph.operators.links import COUNTS_SQL, EDGES_SQL, link_counts, link_edges
from linkgraph.operators.pages import CURRENT_ARTICLES_SQL

DEGREE_COLUMNS = ["page_id", "page_title", "time_stamp", "out_degree", "in_degree"]


def with_in_degree(articles: DataFrame, counts: DataFrame | None = None, keep_unlinked: bool = False) -> DataFrame:
    """Articles with ``in_degree``; unlinked articles dropped unless ``keep_unlinked``."""
    counts = link_counts(articles) if counts is None else counts
    how = "left" if keep_unlinked else "inner"
    joined = articles.join(counts, articles["page_title"] == counts["link"], how).drop("link")
    if keep_unlinked:
        joined = joined.withColumn("in_degree", F.coalesce(F.col("in_degree"), F.lit(0).cast("bigint")))
    return joined


def page_degrees(articles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Articles nobody links to are dropped (inner join by exact title)."""
    return with_in_degree(articles, counts).select(*DEGREE_COLUMNS)


def page_degrees_with_orphans(articles: DataFrame) -> DataFrame:
    return with_in_degree(articles, keep_unlinked=True).select(*DEGREE_COLUMNS)


def resolve_edges(articles: DataFrame) -> DataFrame:
    """(page_id, link_id, page_title): links whose target is an article's title.

    Many sources share a popular target; the join relies on adaptive skew
    handling to split such a key across tasks.
    """
    edges = link_edges(articles).select("page_id", "link")
    lookup = articles.select(F.col("page_id").alias("link_id"), F.col("page_title").alias("target_title"))
    return edges.join(lookup, edges["link"] == lookup["target_title"]).select(
        "page_id", "link_id", F.col("target_title").alias("page_title")
    )


def citation_counts(articles: DataFrame) -> DataFrame:
    """(link_id, in_degree): resolved incoming edges per target article.

    Every resolved edge into an article is an edge whose link equals its
    title, so the count per target id is the per-title count attached to the
    id: aggregated before the join, never per edge.
    """
    counts = link_counts(articles)
    lookup = articles.select(F.col("page_id").alias("link_id"), "page_title")
    return lookup.join(counts, lookup["page_title"] == counts["link"]).select("link_id", "in_degree")


def page_degrees_by_id(articles: DataFrame) -> DataFrame:
    cites = citation_counts(articles)
    return articles.join(cites, articles["page_id"] == cites["link_id"]).select(*DEGREE_COLUMNS)


def incoming_links(articles: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Per linked-to article: sorted titles of the articles linking to it.

    Titles are first gathered per (target, salt) where the salt is a hash of
    the source id, so a target linked from a large share of all pages is
    collected and sorted by many tasks; the final step concatenates sorted
    runs per target.  The full list is the requested output, so no cap.
    """
    titles = articles.select(F.col("page_title").alias("link"))
    # Targets without an article are dropped before their titles are gathered.
    edges = link_edges(articles).join(titles, "link", "left_semi").select(
        "link",
        F.col("page_title").alias("source_title"),
        F.pmod(F.xxhash64("page_id"), F.lit(salt_buckets)).alias("salt"),
    )
    # Titles travel wrapped in a struct: collect_list skips null values, and
    # a linking article without a title still counts as one entry.
    partial = edges.groupBy("link", "salt").agg(
        F.array_sort(F.collect_list(F.struct("source_title"))).alias("titles")
    )
    merged = partial.groupBy("link").agg(
        F.array_sort(
            F.transform(F.flatten(F.collect_list("titles")), lambda t: t["source_title"])
        ).alias("incoming")
    )
    return articles.join(merged, articles["page_title"] == merged["link"]).select(
        "page_id", "page_title", "incoming", F.size("incoming").cast("bigint").alias("in_degree")
    )


def orphan_articles(articles: DataFrame) -> DataFrame:
    """Articles whose title no article (itself included) links to."""
    targets = link_edges(articles).select("link").distinct()
    return articles.join(targets, articles["page_title"] == targets["link"], "left_anti").select(
        "page_id", "page_title", "time_stamp"
    )


def wanted_pages(pages: DataFrame, articles: DataFrame) -> DataFrame:
    """Targets naming no namespace-0 page (article or redirect), by demand."""
    titles = pages.where(F.col("ns") == 0).select(F.col("page_title").alias("title"))
    counts = link_counts(articles)
    return counts.join(titles, counts["link"] == titles["title"], "left_anti").select("link", "in_degree")


def dead_end_articles(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("out_degree") == 0).select("page_id", "page_title", "time_stamp")


def self_links(articles: DataFrame) -> DataFrame:
    return articles.where(F.array_contains("links", F.col("page_title"))).select("page_id", "page_title")


def reciprocal_links(articles: DataFrame) -> DataFrame:
    """Pairs of distinct articles that each link to the other's title.

    Resolved edges are grouped by their two ends, whichever way they point; a
    pair is reciprocal when both directions were seen.
    """
    edges = resolve_edges(articles).select(F.col("page_id").alias("a"), F.col("link_id").alias("b")).where("a != b")
    pairs = (
        edges.groupBy(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        .agg(F.bool_or(F.col("a") < F.col("b")).alias("forward"), F.bool_or(F.col("a") > F.col("b")).alias("backward"))
        .where("forward AND backward")
    )
    titles_a = articles.select(F.col("page_id").alias("page_id_a"), F.col("page_title").alias("title_a"))
    titles_b = articles.select(F.col("page_id").alias("page_id_b"), F.col("page_title").alias("title_b"))
    return (
        pairs.join(titles_a, pairs["src"] == titles_a["page_id_a"])
        .join(titles_b, pairs["dst"] == titles_b["page_id_b"])
        .select("page_id_a", "title_a", "page_id_b", "title_b")
    )


def page_degrees_via_redirects(pages: DataFrame, articles: DataFrame) -> DataFrame:
    """In-degree where a link to a redirect credits its target article (one hop).

    Each distinct target string is resolved once (to the article with that
    title, else through a redirect with that title), then joined back to the
    target counts; a source is counted once per article even if two of its
    links resolve to the same article.
    """
    titles = articles.select(F.col("page_title").alias("title"), F.col("page_id").alias("resolved_id"))
    redirects = pages.where((F.col("ns") == 0) & F.col("is_redirect") & F.col("redirect_title").isNotNull()).select(
        F.col("page_title").alias("title"), "redirect_title"
    )
    via = redirects.join(titles.withColumnRenamed("title", "redirect_title"), "redirect_title").select(
        "title", "resolved_id"
    )
    direct_titles = titles.select("title").distinct()
    via_only = via.join(direct_titles, "title", "left_anti")
    resolution = titles.unionByName(via_only)
    edges = link_edges(articles).select("page_id", "link")
    resolved = edges.join(resolution, edges["link"] == resolution["title"]).select("page_id", "resolved_id").distinct()
    counts = resolved.groupBy("resolved_id").agg(F.count(F.lit(1)).alias("in_degree"))
    return articles.join(counts, articles["page_id"] == counts["resolved_id"]).select(
        "page_id", "page_title", "in_degree"
    )


def case_variant_targets(articles: DataFrame) -> DataFrame:
    """Targets that miss an article title only by case, underscores or spacing."""
    counts = link_counts(articles)
    exact = articles.select(F.col("page_title").alias("link")).distinct()
    misses = counts.join(exact, "link", "left_anti").withColumn("key", title_key(F.col("link")))
    keyed = articles.groupBy(title_key(F.col("page_title")).alias("key")).agg(F.min("page_id").alias("page_id"))
    return misses.join(keyed, "key").select("link", "page_id", "in_degree")


# --- the same results in plain SQL (DuckDB) ----------------------------------

_BASE = CURRENT_ARTICLES_SQL + COUNTS_SQL
_DEG = "page_id, page_title, time_stamp, out_degree, in_degree"

PAGE_DEGREES_SQL = _BASE + f"\nSELECT {_DEG} FROM articles JOIN counts ON page_title = link"
PAGE_DEGREES_WITH_ORPHANS_SQL = (
    _BASE
    + "\nSELECT page_id, page_title, time_stamp, out_degree, coalesce(in_degree, 0) AS in_degree"
    + " FROM articles LEFT JOIN counts ON page_title = link"
)
RESOLVE_EDGES_SQL = (
    CURRENT_ARTICLES_SQL
    + EDGES_SQL
    + "\nSELECT e.page_id, a.page_id AS link_id, a.page_title FROM edges e JOIN articles a ON e.link = a.page_title"
)
CITATION_COUNTS_SQL = (
    CURRENT_ARTICLES_SQL
    + EDGES_SQL
    + "\nSELECT a.page_id AS link_id, count(*) AS in_degree FROM edges e JOIN articles a ON e.link = a.page_title GROUP BY a.page_id"
)
PAGE_DEGREES_BY_ID_SQL = PAGE_DEGREES_SQL
INCOMING_LINKS_SQL = (
    CURRENT_ARTICLES_SQL
    + EDGES_SQL
    + """
SELECT a.page_id, a.page_title, list_sort(list(e.page_title)) AS incoming, count(*) AS in_degree
FROM edges e JOIN articles a ON e.link = a.page_title GROUP BY a.page_id, a.page_title"""
)
ORPHAN_ARTICLES_SQL = (
    CURRENT_ARTICLES_SQL
    + EDGES_SQL
    + "\nSELECT page_id, page_title, time_stamp FROM articles a WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.link = a.page_title)"
)
WANTED_PAGES_SQL = (
    _BASE
    + "\nSELECT link, in_degree FROM counts WHERE NOT EXISTS (SELECT 1 FROM current_pages p WHERE p.ns = 0 AND p.page_title = counts.link)"
)
DEAD_END_ARTICLES_SQL = CURRENT_ARTICLES_SQL + "\nSELECT page_id, page_title, time_stamp FROM articles WHERE out_degree = 0"
SELF_LINKS_SQL = CURRENT_ARTICLES_SQL + "\nSELECT page_id, page_title FROM articles WHERE list_contains(links, page_title)"
RECIPROCAL_LINKS_SQL = (
    CURRENT_ARTICLES_SQL
    + """
SELECT DISTINCT a.page_id AS page_id_a, a.page_title AS title_a, b.page_id AS page_id_b, b.page_title AS title_b
FROM articles a JOIN articles b ON a.page_id < b.page_id
WHERE list_contains(a.links, b.page_title) AND list_contains(b.links, a.page_title)"""
)
PAGE_DEGREES_VIA_REDIRECTS_SQL = (
    CURRENT_ARTICLES_SQL
    + EDGES_SQL
    + """,
resolution AS (
  SELECT page_title AS title, page_id AS resolved_id FROM articles
  UNION ALL
  SELECT r.page_title, a.page_id FROM current_pages r JOIN articles a ON a.page_title = r.redirect_title
  WHERE r.ns = 0 AND r.is_redirect AND NOT EXISTS (SELECT 1 FROM articles x WHERE x.page_title = r.page_title)),
resolved AS (SELECT DISTINCT e.page_id, r.resolved_id FROM edges e JOIN resolution r ON e.link = r.title)
SELECT a.page_id, a.page_title, count(*) AS in_degree FROM resolved JOIN articles a ON a.page_id = resolved.resolved_id
GROUP BY a.page_id, a.page_title"""
)
_KEY = "lower(trim(regexp_replace(replace({0}, '_', ' '), ' +', ' ', 'g')))"
CASE_VARIANT_TARGETS_SQL = (
    _BASE
    + f"""
SELECT c.link, min(a.page_id) AS page_id, any_value(c.in_degree) AS in_degree
FROM counts c JOIN articles a ON {_KEY.format('c.link')} = {_KEY.format('a.page_title')}
WHERE NOT EXISTS (SELECT 1 FROM articles x WHERE x.page_title = c.link)
GROUP BY c.link"""
)
EXTRACT_LINKS_NAMESPACE_AWARE_SQL = (
    CURRENT_ARTICLES_SQL
    + r"""
SELECT page_id, list_sort(list_distinct(list_filter(
  list_transform(regexp_extract_all(coalesce("text", ''), '\[\[([^\[\]]+)\]\]', 1), lambda x: split_part(x, '|', 1)),
  lambda t: NOT (contains(t, ':') AND (
    lower(split_part(t, ':', 1)) IN ('talk', 'user', 'project', 'file', 'image', 'media', 'template',
                                     'category', 'help', 'portal', 'special')
    OR regexp_full_match(split_part(t, ':', 1), '[a-z]{2,3}')))))) AS links
FROM articles"""
)
EXTRACT_LINKS_NORMALIZED_SQL = (
    CURRENT_ARTICLES_SQL
    + """
SELECT page_id, list_sort(list_distinct(list_filter(list_transform(links, lambda x:
    upper(left(trim(regexp_replace(replace(split_part(x, '#', 1), '_', ' '), ' +', ' ', 'g')), 1))
    || substr(trim(regexp_replace(replace(split_part(x, '#', 1), '_', ' '), ' +', ' ', 'g')), 2)),
  lambda y: y <> ''))) AS links
FROM articles"""
)
