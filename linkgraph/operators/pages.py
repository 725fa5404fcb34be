"""Page rows: validation, flattening and keeping the newest version of a page.

A load can hold one page several times: overlapping shards, a file listed
twice, or a later dump with a newer revision.  Everything that counts pages
first keeps exactly one version per page id (:func:`current_pages`): the row
whose newest revision has the latest timestamp (unparseable = oldest), then
the greatest revision id.  Only then are articles selected, so a page that
later turned into a redirect no longer counts as an article.

Link extraction happens per row *before* that deduplication, so the shuffle
that deduplicates carries link arrays rather than full wikitext.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.times import parse_wiki_time
from linkgraph.functions.wikitext import link_targets


def is_valid() -> Column:
    return F.col("_corrupt_record").isNull() & F.col("id").isNotNull()


def is_main_article() -> Column:
    """Namespace 0 and no redirect element (an empty ``<redirect />`` is a redirect)."""
    return (F.col("ns") == 0) & F.col("redirect").isNull()


def newest_revision_index() -> Column:
    """1-based position of the revision element with the greatest id (then timestamp).

    Built from the ``revision.id`` and ``revision.timestamp`` field arrays,
    so the scan reads those two fields only; the text is read only by
    queries that use it.
    """
    zipped = F.arrays_zip(
        F.col("revision.id"),
        F.col("revision.timestamp"),
        F.sequence(F.lit(1), F.greatest(F.size(F.col("revision.id")), F.lit(1))),
    )
    return F.array_max(zipped).getField("2")


def flatten_rows(raw: DataFrame) -> DataFrame:
    """One flat row per raw page row, with its newest revision's fields.

    Columns: page_id, ns, page_title, is_redirect, redirect_title,
    revision_id, timestamp, text, has_text (a text value is present, even
    an empty one), time_stamp, shard, loaded_at.
    """
    idx = newest_revision_index()
    timestamp = F.try_element_at(F.col("revision.timestamp"), idx)
    deleted = F.try_element_at(F.col("revision.text._deleted"), idx).isNotNull()
    text = F.try_element_at(F.col("revision.text._VALUE"), idx)
    return raw.select(
        F.col("id").alias("page_id"),
        F.col("ns"),
        F.col("title").alias("page_title"),
        F.col("redirect").isNotNull().alias("is_redirect"),
        F.col("redirect._title").alias("redirect_title"),
        F.try_element_at(F.col("revision.id"), idx).alias("revision_id"),
        timestamp.alias("timestamp"),
        F.when(~deleted, text).alias("text"),
        text.isNotNull().alias("has_text"),
        parse_wiki_time(timestamp).alias("time_stamp"),
        F.col("shard"),
        F.col("loaded_at"),
    )


def newest_first() -> list[Column]:
    """Version order: latest time_stamp first (null oldest), then greatest revision id.

    Copies equal in both should be the same page, but loads do deliver such
    copies with the text deleted in one of them; the later load wins, then
    the copy whose text is present, then the greatest shard name, so the
    choice never depends on partitioning.
    """
    return [
        F.col("time_stamp").desc_nulls_last(),
        F.col("revision_id").desc_nulls_last(),
        F.col("loaded_at").desc_nulls_last(),
        F.col("has_text").desc_nulls_last(),
        F.col("shard").desc_nulls_last(),
    ]


def keep_newest(rows: DataFrame, key: str | list[str] = "page_id", order: list[Column] | None = None) -> DataFrame:
    """Keep one row per ``key``: the first in ``order`` (default: newest version).

    Written as ``row_number() = 1`` so Spark inserts a partial group limit
    before the shuffle: a key repeated many times is cut to one row per map
    partition before anything moves.
    """
    window = Window.partitionBy(key).orderBy(*(order or newest_first()))
    return (
        rows.withColumn("_version", F.row_number().over(window))
        .where(F.col("_version") == 1)
        .drop("_version")
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    """Flattened rows that a load may use: parsed, with a page id."""
    return flatten_rows(raw.where(is_valid()))


def current_pages(
    raw: DataFrame,
    with_links: bool = False,
    with_text: bool = False,
    article_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """The newest version of every page, any namespace, redirects included.

    Columns: page_id, ns, page_title, is_redirect, redirect_title,
    revision_id, timestamp, time_stamp, has_text, shard, loaded_at; plus
    ``links`` when asked, ``text`` when asked, and any ``article_columns``
    (name -> expression over ``text``).  Derived columns are computed per row
    for article rows only (null for other pages) and before the shuffle, so
    the text itself never moves unless ``with_text`` is set.
    """
    rows = valid_rows(raw)
    derived = dict(article_columns or {})
    if with_links:
        derived["links"] = link_targets(F.col("text"))
    article = (F.col("ns") == 0) & ~F.col("is_redirect")
    for name, expr in derived.items():
        rows = rows.withColumn(name, F.when(article, expr))
    if not with_text:
        rows = rows.drop("text")
    return keep_newest(rows)


def articles_of(pages: DataFrame) -> DataFrame:
    """Main-namespace pages without a redirect element."""
    return pages.where((F.col("ns") == 0) & ~F.col("is_redirect"))


def current_articles(
    raw: DataFrame,
    with_text: bool = False,
    article_columns: dict[str, Column] | None = None,
) -> DataFrame:
    """The newest version of every article with its sorted link set.

    Columns: page_id, page_title, revision_id, time_stamp, links, out_degree
    (plus text and ``article_columns`` on request).
    """
    extra = list((article_columns or {}).keys()) + (["text"] if with_text else [])
    pages = current_pages(raw, with_links=True, with_text=with_text, article_columns=article_columns)
    return (
        articles_of(pages)
        .select("page_id", "page_title", "revision_id", "time_stamp", "links", *extra)
        .withColumn("out_degree", F.size("links").cast("bigint"))
    )


# --- operators over raw rows, without per-page deduplication -------------


def main_articles(raw: DataFrame) -> DataFrame:
    """Parsed main-namespace, non-redirect rows; repeats and versions all stay."""
    return raw.where(F.col("_corrupt_record").isNull() & is_main_article()).select(
        "id", "title", "shard", "loaded_at"
    )


def article_text(raw: DataFrame) -> DataFrame:
    """Flatten every main-article row to its newest revision's fields and text."""
    rows = flatten_rows(raw.where(F.col("_corrupt_record").isNull() & is_main_article()))
    return rows.select("page_id", "page_title", "revision_id", "timestamp", "text", "time_stamp")


def page_catalog(raw: DataFrame) -> DataFrame:
    """Distinct (page_id, page_title, time_stamp) of main-article rows."""
    rows = flatten_rows(raw.where(F.col("_corrupt_record").isNull() & is_main_article()))
    return rows.select("page_id", "page_title", "time_stamp").distinct()


def dedupe_pages(raw: DataFrame) -> DataFrame:
    """One row per page id, the newest version, every namespace."""
    return current_pages(raw).select(
        "page_id", "ns", "page_title", "is_redirect", "revision_id", "time_stamp"
    )


def title_lookup(articles: DataFrame) -> DataFrame:
    """(link_id, page_title) dictionary of current articles."""
    return articles.select(F.col("page_id").alias("link_id"), "page_title")


def read_revisions(raw: DataFrame) -> DataFrame:
    """Every revision element as its own row, without its page."""
    rev = F.explode("revision").alias("rev")
    return raw.select(rev).select(
        F.col("rev.id").alias("revision_id"),
        F.col("rev.timestamp").alias("timestamp"),
        F.when(F.col("rev.text._deleted").isNull(), F.col("rev.text._VALUE")).alias("text"),
        F.coalesce(F.col("rev.text._deleted").isNotNull(), F.lit(False)).alias("deleted"),
    )


def quarantine_reason() -> Column:
    """The first reason, in a fixed order, why a raw row must not be loaded."""
    timestamp = F.try_element_at(F.col("revision.timestamp"), newest_revision_index())
    return (
        F.when(F.col("_corrupt_record").isNotNull(), F.lit("corrupt"))
        .when(F.col("id").isNull(), F.lit("missing_id"))
        .when(F.coalesce(F.size(F.col("revision.id")), F.lit(0)) <= 0, F.lit("no_revision"))
        .when(parse_wiki_time(timestamp).isNull(), F.lit("bad_timestamp"))
    )


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, bad rows with a ``reason`` column)."""
    tagged = raw.withColumn("reason", quarantine_reason())
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def quarantine_bad_pages(raw: DataFrame) -> DataFrame:
    """One row per bad input row: id, shard, loaded_at, reason."""
    _, bad = split_bad_rows(raw)
    return bad.select("id", "shard", "loaded_at", "reason")


def namespace_census(raw: DataFrame) -> DataFrame:
    """Current pages per (namespace, redirect flag)."""
    return (
        current_pages(raw)
        .groupBy("ns", "is_redirect")
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def shard_overlap_report(raw: DataFrame) -> DataFrame:
    """Pages loaded more than once, and which revision the load keeps."""
    rows = valid_rows(raw)
    newest = F.struct(
        F.col("time_stamp").isNotNull(), F.col("time_stamp"), F.col("revision_id")
    )
    return (
        rows.groupBy("page_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("shard").alias("shards"),
            F.countDistinct("revision_id").alias("versions"),
            F.max_by("revision_id", newest).alias("kept_revision_id"),
        )
        .where(F.col("copies") > 1)
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------
# The same rules stated in plain SQL (DuckDB dialect, input tables as views
# named after them).  Tests run these over small inputs and compare.

PAGE_ROWS_SQL = r"""page_rows AS (
  SELECT id AS page_id, ns, title AS page_title, redirect IS NOT NULL AS is_redirect,
         redirect._title AS redirect_title, r.id AS revision_id, r."timestamp" AS "timestamp",
         CASE WHEN r."text"._deleted IS NULL THEN r."text"._VALUE END AS "text",
         r."text"._VALUE IS NOT NULL AS has_text,
         CASE WHEN regexp_full_match(r."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
              THEN try_strptime(r."timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS time_stamp,
         shard, loaded_at
  FROM (SELECT *, list_max(revision) AS r FROM wiki_pages)
  WHERE _corrupt_record IS NULL AND id IS NOT NULL)"""

LINKS_SQL = r"""list_sort(list_distinct(list_transform(
    list_filter(regexp_extract_all(coalesce("text", ''), '\[\[([^\[\]]+)\]\]', 1), lambda x: NOT contains(x, ':')),
    lambda x: split_part(x, '|', 1))))"""

CURRENT_PAGES_SQL = (
    "WITH "
    + PAGE_ROWS_SQL
    + r""",
current_pages AS (
  SELECT * EXCLUDE (_v) FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id
      ORDER BY time_stamp DESC NULLS LAST, revision_id DESC NULLS LAST,
               loaded_at DESC NULLS LAST, has_text DESC, shard DESC NULLS LAST) AS _v
    FROM page_rows) WHERE _v = 1)"""
)

CURRENT_ARTICLES_SQL = (
    CURRENT_PAGES_SQL
    + f""",
articles AS (
  SELECT *, CAST(len(links) AS BIGINT) AS out_degree FROM (
    SELECT page_id, page_title, revision_id, time_stamp, "text", {LINKS_SQL} AS links
    FROM current_pages WHERE ns = 0 AND NOT is_redirect))"""
)

MAIN_ARTICLES_SQL = """SELECT id, title, shard, loaded_at FROM wiki_pages
WHERE _corrupt_record IS NULL AND ns = 0 AND redirect IS NULL"""

ARTICLE_TEXT_SQL = r"""SELECT id AS page_id, title AS page_title, r.id AS revision_id, r."timestamp" AS "timestamp",
  CASE WHEN r."text"._deleted IS NULL THEN r."text"._VALUE END AS "text",
  CASE WHEN regexp_full_match(r."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
       THEN try_strptime(r."timestamp", '%Y-%m-%dT%H:%M:%SZ') END AS time_stamp
FROM (SELECT *, list_max(revision) AS r FROM wiki_pages)
WHERE _corrupt_record IS NULL AND ns = 0 AND redirect IS NULL"""

PAGE_CATALOG_SQL = f"SELECT DISTINCT page_id, page_title, time_stamp FROM ({ARTICLE_TEXT_SQL})"

DEDUPE_PAGES_SQL = (
    CURRENT_PAGES_SQL
    + "\nSELECT page_id, ns, page_title, is_redirect, revision_id, time_stamp FROM current_pages"
)

READ_REVISIONS_SQL = """SELECT r.id AS revision_id, r."timestamp" AS "timestamp",
  CASE WHEN r."text"._deleted IS NULL THEN r."text"._VALUE END AS "text",
  coalesce(r."text"._deleted IS NOT NULL, false) AS deleted
FROM (SELECT unnest(revision) AS r FROM wiki_pages)"""

QUARANTINE_SQL = r"""SELECT id, shard, loaded_at, reason FROM (
  SELECT id, shard, loaded_at, CASE
    WHEN _corrupt_record IS NOT NULL THEN 'corrupt'
    WHEN id IS NULL THEN 'missing_id'
    WHEN revision IS NULL OR len(revision) = 0 THEN 'no_revision'
    WHEN NOT coalesce(regexp_full_match(list_max(revision)."timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z'), false)
      OR try_strptime(list_max(revision)."timestamp", '%Y-%m-%dT%H:%M:%SZ') IS NULL THEN 'bad_timestamp'
    END AS reason
  FROM wiki_pages) WHERE reason IS NOT NULL"""

NAMESPACE_CENSUS_SQL = (
    CURRENT_PAGES_SQL
    + "\nSELECT ns, is_redirect, count(*) AS pages FROM current_pages GROUP BY ns, is_redirect"
)

SHARD_OVERLAP_SQL = (
    "WITH "
    + PAGE_ROWS_SQL
    + """
SELECT page_id, count(*) AS copies, count(DISTINCT shard) AS shards, count(DISTINCT revision_id) AS versions,
  arg_max(revision_id, (time_stamp IS NOT NULL, time_stamp, revision_id)) AS kept_revision_id
FROM page_rows GROUP BY page_id HAVING count(*) > 1"""
)
