"""Dashboard reports: freshness histograms, top-k lists and search answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.keys import search_key
from linkgraph.functions.times import midnight_of, strict_date
from linkgraph.operators.hotkeys import hot_keys, join_lookup
from linkgraph.operators.links import COUNTS_SQL, PERMALINK_BASE, permalink, with_rank
from linkgraph.operators.pages import CURRENT_ARTICLES_SQL
from linkgraph.session import cut_lineage

DEFAULT_START = "2008-01-01"
DEFAULT_END = "2019-07-01"


def _check_range(start: str | None, end: str | None) -> None:
    if start is None or end is None:
        raise ValueError("both ends of the date range are required")


def edited_between(df: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Rows whose time_stamp lies in [start midnight, end midnight], UTC.

    The end bound is midnight, so the rest of the end date is excluded; a
    null time_stamp never qualifies.
    """
    _check_range(start, end)
    return df.where(F.col("time_stamp").between(midnight_of(start), midnight_of(end)))


def stale_popular_pages(degrees: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 100) -> DataFrame:
    """The k most linked-to articles last edited in the range (ties: page_id)."""
    order = [F.desc("in_degree"), F.asc("page_id")]
    top = edited_between(degrees, start, end).orderBy(*order).limit(k)
    return with_rank(top, order).select(
        F.col("rank").cast("int"), "page_id", "page_title", "time_stamp", "out_degree", "in_degree"
    )


def monthly_freshness(articles: DataFrame) -> DataFrame:
    """(month, frequency): articles by UTC month of last edit; null month for unknown."""
    return articles.groupBy(F.date_trunc("month", "time_stamp").alias("month")).agg(
        F.count(F.lit(1)).alias("frequency")
    )


def daily_freshness(articles: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, days: int = 20) -> DataFrame:
    """(day, frequency) for the earliest ``days`` non-empty days in the range."""
    return (
        edited_between(articles, start, end)
        .groupBy(F.date_trunc("day", "time_stamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("frequency"))
        .orderBy("day")
        .limit(days)
    )


def random_pages(articles: DataFrame, seed: int = 42, k: int = 1) -> DataFrame:
    """k articles in the order of md5(seed ':' page_id), then page_id.

    A hash of the id, not ``rand()``, so the pick depends only on the seed
    and the data, never on partitioning.
    """
    score = F.md5(F.concat(F.lit(f"{seed}:"), F.col("page_id").cast("string")))
    return articles.orderBy(score, F.col("page_id")).limit(k).select("page_id", "page_title")


def staleness_by_year(with_degrees: DataFrame) -> DataFrame:
    """Per UTC year of last edit: articles, linked articles, total in-degree."""
    return with_degrees.groupBy(F.year("time_stamp").alias("edit_year")).agg(
        F.count(F.lit(1)).alias("articles"),
        F.count(F.when(F.col("in_degree") > 0, 1)).alias("linked_articles"),
        F.sum("in_degree").cast("bigint").alias("total_in_degree"),
    )


def top_stale_per_year(degrees: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC year of last edit, the k most linked-to articles.

    ``row_number() <= k`` lets Spark cut every year to k rows per map
    partition before the shuffle, so a year holding most articles does not
    land whole in one task.
    """
    window = Window.partitionBy("edit_year").orderBy(F.desc("in_degree"), F.asc("page_id"))
    return (
        degrees.where(F.col("time_stamp").isNotNull())
        .withColumn("edit_year", F.year("time_stamp"))
        .withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("edit_year", F.col("rank").cast("int"), "page_id", "page_title", "time_stamp", "in_degree")
    )


def in_degree_histogram(with_degrees: DataFrame) -> DataFrame:
    return with_degrees.groupBy("in_degree").agg(F.count(F.lit(1)).alias("articles"))


def category_freshness(with_degrees: DataFrame) -> DataFrame:
    """Per (category, UTC year of last edit): articles, linked articles, total in-degree.

    ``with_degrees`` holds one row per article with ``categories`` and
    ``in_degree`` (0 when unlinked).  A category holding most articles is
    reduced map-side by the partial aggregate.
    """
    return (
        with_degrees.select(
            F.explode("categories").alias("category"), F.year("time_stamp").alias("edit_year"), "in_degree"
        )
        .groupBy("category", "edit_year")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            F.count(F.when(F.col("in_degree") > 0, 1)).alias("linked_articles"),
            F.sum("in_degree").cast("bigint").alias("total_in_degree"),
        )
    )


def find_title(degrees: DataFrame, title: str) -> DataFrame:
    """The dashboard's lookup of one typed title: exact, case-sensitive; no row if absent.

    The title is a literal value, never pasted into SQL text.
    """
    return degrees.where(F.col("page_title") == F.lit(title)).select(
        "page_id", "page_title", "time_stamp", "out_degree", "in_degree"
    )


# --- title searches -------------------------------------------------------


def distinct_searches(searches: DataFrame) -> DataFrame:
    """One row per search_id (repeated deliveries are identical copies)."""
    return searches.dropDuplicates(["search_id"])


def first_by_title(table: DataFrame) -> DataFrame:
    """One row per title: the smallest page_id among articles sharing it."""
    return table.withColumn(
        "_n", F.row_number().over(Window.partitionBy("page_title").orderBy("page_id"))
    ).where(F.col("_n") == 1).drop("_n")


def find_page(degrees: DataFrame, searches: DataFrame) -> DataFrame:
    """Linked-to articles whose exact title was searched at least once.

    Queries are reduced to distinct strings first, so the search most often
    typed costs one row, not one per search.
    """
    queries = searches.where(F.col("query").isNotNull()).select(F.col("query")).distinct()
    return degrees.join(queries, degrees["page_title"] == queries["query"], "left_semi").select(
        "page_id", "page_title", "time_stamp", "out_degree", "in_degree"
    )


def answer_title_searches(degrees: DataFrame, searches: DataFrame, preview_limit: int = 100, base: str = PERMALINK_BASE) -> DataFrame:
    """Every distinct search with its matching article's row, or found = false.

    The lookup side holds one row per title.  Searches repeat some titles very
    often; those are spread over tasks.  An empty query never matches, even an
    article with an empty title.
    """
    lookup = first_by_title(degrees).select(
        "page_id",
        F.col("page_title").alias("query"),
        F.col("page_title").alias("match_title"),
        "time_stamp",
        "out_degree",
        "in_degree",
        F.array_join(F.slice("links", 1, preview_limit), ", ").alias("preview"),
    )
    hot = hot_keys(searches, ["query"])
    found = join_lookup(distinct_searches(searches), lookup.where("query != ''"), ["query"], hot, "search_id", "left")
    return found.select(
        "search_id",
        "searched_at",
        "query",
        F.col("page_id").isNotNull().alias("found"),
        "page_id",
        F.col("match_title").alias("page_title"),
        "time_stamp",
        "out_degree",
        "in_degree",
        "preview",
        F.when(F.col("page_id").isNotNull(), permalink(F.col("page_id"), base)).alias("permalink"),
    )


def search_miss_report(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct queries that match no title exactly, with a suggested title."""
    per_query = (
        distinct_searches(searches)
        .where(F.col("query").isNotNull())
        .groupBy("query")
        .agg(F.count(F.lit(1)).alias("searches"))
    )
    titles = articles.select(F.col("page_title").alias("query")).distinct()
    misses = per_query.join(titles, "query", "left_anti").withColumn("key", search_key(F.col("query")))
    suggestions = (
        articles.select("page_id", "page_title", search_key(F.col("page_title")).alias("key"))
        .groupBy("key")
        .agg(F.min_by("page_title", "page_id").alias("suggestion"))
    )
    return misses.join(suggestions, "key", "left").select("query", "searches", "suggestion")


def link_rank_top(ranks: DataFrame, with_degrees: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = 100) -> DataFrame:
    """The k articles of the range with the highest link rank, and each one's place by incoming links.

    ``ranks`` and ``with_degrees`` cover all articles.  A place by incoming
    links is counted from the number of articles per in-degree, plus those of
    equal in-degree with a smaller id, so the articles are never sorted as a whole.
    """
    articles = edited_between(with_degrees, start, end)
    order = [F.desc("link_rank"), F.asc("page_id")]
    ranked = articles.join(ranks.withColumnRenamed("rank", "link_rank"), "page_id")
    top = with_rank(ranked.orderBy(*order).limit(k), order)
    higher = Window.orderBy(F.desc("in_degree")).rowsBetween(Window.unboundedPreceding, -1)
    above = articles.groupBy("in_degree").count().select("in_degree", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("above"))
    equal = top.select("in_degree", F.col("page_id").alias("top_id"))
    before = articles.select("page_id", "in_degree").join(equal, "in_degree").where(F.col("page_id") < F.col("top_id"))
    before = before.groupBy(F.col("top_id").alias("page_id")).agg(F.count(F.lit(1)).alias("before"))
    return top.join(above, "in_degree").join(before, "page_id", "left").select(
        F.col("rank").cast("int").alias("place"),
        "page_id",
        "page_title",
        "time_stamp",
        "link_rank",
        "in_degree",
        (F.col("above") + F.coalesce("before", F.lit(0)) + 1).alias("in_degree_place"),
    )


def stale_searched_pages(degrees: DataFrame, searches: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Linked-to articles last edited in the range whose exact title was searched, and how often.

    Searches are counted per query before the join, so a title typed very often is one row there.
    """
    asked = distinct_searches(searches).where(F.col("query") != "").groupBy("query").agg(F.count(F.lit(1)).alias("searches"))
    found = first_by_title(degrees).join(asked, F.col("page_title") == F.col("query"))
    return edited_between(found, start, end).select("page_id", "page_title", "time_stamp", "in_degree", "searches")


# --- top-k per requested date range ---------------------------------------

DAY_SECONDS = 86400
# Dyadic levels: blocks of 2^0 .. 2^(LEVELS-1) days cover any range up to 2^LEVELS days.
LEVELS = 24


def _day_index(ts: Column) -> Column:
    return F.floor(F.unix_seconds(ts) / F.lit(DAY_SECONDS))


def _cover_blocks(first_day: Column, last_day_exclusive: Column) -> Column:
    """The canonical dyadic blocks exactly covering days [first, last).

    Level L holds blocks of 2^L days; block (L, b) covers days
    [b*2^L, (b+1)*2^L).  As in a segment-tree query, with
    lo = ceil(first / 2^L) and hi = floor(last / 2^L), level L contributes
    block lo if lo < hi and lo is odd, and block hi - 1 if lo < hi and hi is
    odd: at most two blocks per level.
    """
    def per_level(level: Column) -> Column:
        width = F.pow(F.lit(2), level)
        lo = F.ceil(first_day / width).cast("bigint")
        hi = F.floor(last_day_exclusive / width).cast("bigint")
        left = F.when((lo < hi) & (F.pmod(lo, F.lit(2)) == 1), F.struct(level.alias("level"), lo.alias("block")))
        right = F.when((lo < hi) & (F.pmod(hi, F.lit(2)) == 1), F.struct(level.alias("level"), (hi - 1).alias("block")))
        return F.array(left, right)

    levels = F.sequence(F.lit(0), F.lit(LEVELS - 1))
    return F.filter(F.flatten(F.transform(levels, per_level)), lambda b: b.isNotNull())


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests with two ``YYYY-MM-DD`` dates in order, as midnights ``start_ts`` and ``end_ts``."""
    bounds = [strict_date(F.col(f"{side}_date")).alias(f"{side}_ts") for side in ("start", "end")]
    return requests.select("request_id", *bounds).where(F.col("start_ts") <= F.col("end_ts"))


def daily_freshness_by_request(articles: DataFrame, requests: DataFrame, days: int = 20) -> DataFrame:
    """(request_id, day, frequency): the earliest ``days`` non-empty days of every valid requested range.

    Non-empty days are numbered, so a range looks up the ``days`` numbers from
    its start on, however long it is.  Single-task windows here run over
    calendar days, not over articles.  Of the end day only its midnight counts.
    """
    day = F.date_trunc("day", "time_stamp").alias("day")
    daily = cut_lineage(
        articles.where(F.col("time_stamp").isNotNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("whole"), F.count_if(F.col("time_stamp") == F.date_trunc("day", "time_stamp")).alias("midnight"))
    )
    valid = valid_requests(requests)
    ranges = valid.select("start_ts", "end_ts").distinct()
    earlier = Window.orderBy(_day_index(F.col("at"))).rangeBetween(Window.unboundedPreceding, -1)
    marks = daily.select(F.col("day").alias("at"), F.lit(1).alias("filled")).unionByName(
        ranges.select(F.col("start_ts").alias("at"), F.lit(0).alias("filled")).distinct()
    )
    numbers = marks.withColumn("number", F.coalesce(F.sum("filled").over(earlier), F.lit(0)))
    numbered = daily.join(numbers.where("filled = 1").select(F.col("at").alias("day"), "number"), "day")
    firsts = numbers.where("filled = 0").select(F.col("at").alias("start_ts"), F.explode(F.sequence("number", F.col("number") + days - 1)).alias("number"))
    frequency = F.when(F.col("day") == F.col("end_ts"), F.col("midnight")).otherwise(F.col("whole")).alias("frequency")
    charts = ranges.join(firsts, "start_ts").join(numbered, "number").where(F.col("day") <= F.col("end_ts")).select("start_ts", "end_ts", "day", frequency)
    return valid.join(charts.where("frequency > 0"), ["start_ts", "end_ts"]).select("request_id", "day", "frequency")


def stale_popular_by_request(degrees: DataFrame, requests: DataFrame, k: int = 100) -> DataFrame:
    """For every valid requested range, the k most linked-to articles in it.

    A range [start midnight, end midnight] is the union of whole days
    [start, end) and the single instant ``end``.  Whole days are covered by
    at most two dyadic day-blocks per level; the top k of every block is
    precomputed once, so each distinct range ranks at most
    (2 * LEVELS + 1) * k candidates instead of scanning every article in it.
    No (request, article) pair is ever enumerated.
    """
    order = [F.desc("in_degree"), F.asc("page_id")]
    cols = ["page_id", "page_title", "time_stamp", "in_degree", "out_degree"]
    dated = degrees.where(F.col("time_stamp").isNotNull()).select(*cols).withColumn("day", _day_index(F.col("time_stamp")))

    # Top k of every dyadic block at every level (partial group limit before the shuffle).
    per_level = dated.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    per_level = per_level.withColumn("block", F.floor(F.col("day") / F.pow(F.lit(2), F.col("level"))).cast("bigint"))
    block_top = (
        per_level.withColumn("_n", F.row_number().over(Window.partitionBy("level", "block").orderBy(*order)))
        .where(F.col("_n") <= k)
        .drop("_n", "day")
    )
    # Top k of articles edited exactly at a midnight, keyed by that instant.
    instant_top = (
        dated.where(F.col("time_stamp") == F.date_trunc("day", "time_stamp"))
        .withColumn("_n", F.row_number().over(Window.partitionBy("time_stamp").orderBy(*order)))
        .where(F.col("_n") <= k)
        .drop("_n", "day")
    )

    valid = valid_requests(requests)
    ranges = valid.select("start_ts", "end_ts").distinct()
    blocks = ranges.select(
        "start_ts",
        "end_ts",
        F.explode(_cover_blocks(_day_index(F.col("start_ts")), _day_index(F.col("end_ts")))).alias("b"),
    ).select("start_ts", "end_ts", F.col("b.level").alias("level"), F.col("b.block").alias("block"))

    from_blocks = blocks.join(block_top, ["level", "block"]).select("start_ts", "end_ts", *cols)
    at_end = ranges.join(instant_top, ranges["end_ts"] == instant_top["time_stamp"]).select("start_ts", "end_ts", *cols)
    candidates = from_blocks.unionByName(at_end)
    ranked = (
        candidates.withColumn("rank", F.row_number().over(Window.partitionBy("start_ts", "end_ts").orderBy(*order)))
        .where(F.col("rank") <= k)
    )
    dates = ["start_ts", "end_ts"]
    return join_lookup(valid, ranked, dates, hot_keys(valid, dates), "request_id").select(
        "request_id", F.col("rank").cast("int"), "page_id", "page_title", "time_stamp", "in_degree", "out_degree"
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------

_IN_RANGE = "time_stamp BETWEEN TIMESTAMP '2008-01-01 00:00:00' AND TIMESTAMP '2019-07-01 00:00:00'"
_DEGREES = (
    CURRENT_ARTICLES_SQL
    + COUNTS_SQL
    + ",\ndegrees AS (SELECT a.*, c.in_degree FROM articles a JOIN counts c ON a.page_title = c.link)"
    + ",\nall_degrees AS (SELECT a.*, coalesce(c.in_degree, 0) AS in_degree FROM articles a LEFT JOIN counts c ON a.page_title = c.link)"
)

EDITED_BETWEEN_SQL = CURRENT_ARTICLES_SQL + f"\nSELECT page_id, page_title, time_stamp FROM articles WHERE {_IN_RANGE}"
STALE_POPULAR_PAGES_SQL = (
    _DEGREES
    + f"""
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, page_id) AS INTEGER) AS rank,
  page_id, page_title, time_stamp, out_degree, in_degree
FROM degrees WHERE {_IN_RANGE} ORDER BY in_degree DESC, page_id LIMIT 100"""
)
MONTHLY_FRESHNESS_SQL = (
    CURRENT_ARTICLES_SQL
    + "\nSELECT date_trunc('month', time_stamp) AS month, count(*) AS frequency FROM articles GROUP BY 1"
)
DAILY_FRESHNESS_SQL = (
    CURRENT_ARTICLES_SQL
    + f"\nSELECT date_trunc('day', time_stamp) AS day, count(*) AS frequency FROM articles WHERE {_IN_RANGE} GROUP BY 1 ORDER BY 1 LIMIT 20"
)
RANDOM_PAGES_SQL = (
    CURRENT_ARTICLES_SQL
    + "\nSELECT page_id, page_title FROM articles ORDER BY md5('42:' || CAST(page_id AS VARCHAR)), page_id LIMIT 1"
)
STALENESS_BY_YEAR_SQL = (
    _DEGREES
    + """
SELECT CAST(year(time_stamp) AS INTEGER) AS edit_year, count(*) AS articles,
  count(*) FILTER (WHERE in_degree > 0) AS linked_articles, CAST(sum(in_degree) AS BIGINT) AS total_in_degree
FROM all_degrees GROUP BY 1"""
)
TOP_STALE_PER_YEAR_SQL = (
    _DEGREES
    + """
SELECT * FROM (
  SELECT CAST(year(time_stamp) AS INTEGER) AS edit_year,
    CAST(row_number() OVER (PARTITION BY year(time_stamp) ORDER BY in_degree DESC, page_id) AS INTEGER) AS rank,
    page_id, page_title, time_stamp, in_degree
  FROM degrees WHERE time_stamp IS NOT NULL) WHERE rank <= 10"""
)
CATEGORY_FRESHNESS_SQL = (
    _DEGREES
    + r""",
cats AS (
  SELECT page_id, unnest(list_distinct(list_filter(list_transform(regexp_extract_all(coalesce("text", ''),
    '\[\[[ ]*[Cc][Aa][Tt][Ee][Gg][Oo][Rr][Yy][ ]*:([^\[\]|]+)(?:\|[^\[\]]*)?\]\]', 1),
    lambda n: trim(n)), lambda n: n <> ''))) AS category
  FROM articles)
SELECT c.category, CAST(year(d.time_stamp) AS INTEGER) AS edit_year, count(*) AS articles,
  count(*) FILTER (WHERE d.in_degree > 0) AS linked_articles, CAST(sum(d.in_degree) AS BIGINT) AS total_in_degree
FROM cats c JOIN all_degrees d USING (page_id) GROUP BY 1, 2"""
)
IN_DEGREE_HISTOGRAM_SQL = _DEGREES + "\nSELECT in_degree, count(*) AS articles FROM all_degrees GROUP BY in_degree"
FIND_PAGE_SQL = (
    _DEGREES
    + """
SELECT page_id, page_title, time_stamp, out_degree, in_degree FROM degrees
WHERE page_title IN (SELECT query FROM title_searches WHERE query IS NOT NULL)"""
)
ANSWER_TITLE_SEARCHES_SQL = (
    _DEGREES
    + """,
searches AS (SELECT DISTINCT ON (search_id) search_id, searched_at, query FROM title_searches),
lookup AS (SELECT DISTINCT ON (page_title) * FROM degrees ORDER BY page_title, page_id)
SELECT s.search_id, s.searched_at, s.query, l.page_id IS NOT NULL AS found, l.page_id, l.page_title, l.time_stamp,
  l.out_degree, l.in_degree, array_to_string(l.links[1:100], ', ') AS preview,
  CASE WHEN l.page_id IS NOT NULL THEN 'https://lorawiki.example/?curid=' || CAST(l.page_id AS VARCHAR) END AS permalink
FROM searches s LEFT JOIN lookup l ON s.query = l.page_title AND s.query <> ''"""
)
_SKEY = "lower(trim(regexp_replace(replace(nfc_normalize({0}), '_', ' '), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')))"
SEARCH_MISS_REPORT_SQL = (
    CURRENT_ARTICLES_SQL
    + f""",
searches AS (SELECT DISTINCT ON (search_id) search_id, query FROM title_searches),
misses AS (SELECT query, count(*) AS searches FROM searches WHERE query IS NOT NULL
  AND query NOT IN (SELECT page_title FROM articles WHERE page_title IS NOT NULL) GROUP BY query),
keyed AS (SELECT {_SKEY.format('page_title')} AS key, arg_min(page_title, page_id) AS suggestion FROM articles GROUP BY 1)
SELECT m.query, m.searches, k.suggestion FROM misses m LEFT JOIN keyed k ON {_SKEY.format('m.query')} = k.key"""
)
STALE_POPULAR_BY_REQUEST_SQL = (
    _DEGREES
    + r""",
valid AS (
  SELECT request_id, CAST(start_date AS DATE)::TIMESTAMP AS s, CAST(end_date AS DATE)::TIMESTAMP AS e FROM (
    SELECT request_id,
      CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(start_date, '%Y-%m-%d') END AS start_date,
      CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(end_date, '%Y-%m-%d') END AS end_date
    FROM range_requests)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT * FROM (
  SELECT v.request_id,
    CAST(row_number() OVER (PARTITION BY v.request_id ORDER BY d.in_degree DESC, d.page_id) AS INTEGER) AS rank,
    d.page_id, d.page_title, d.time_stamp, d.in_degree, d.out_degree
  FROM valid v JOIN degrees d ON d.time_stamp BETWEEN v.s AND v.e) WHERE rank <= 100"""
)

SEARCH_TRENDS_SQL = f"""SELECT date_trunc('hour', searched_at) AS hour, {_SKEY.format("query")} AS title, count(DISTINCT search_id) AS searches
FROM title_searches WHERE {_SKEY.format("query")} <> '' GROUP BY ALL"""
