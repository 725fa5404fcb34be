"""How articles and their links developed over the time a history dump covers.

All reports start from distinct revisions.  None of them builds a row per page
and month or per link and date: an edit changes a total when it happens, and
running sums over months or dates turn the changes into totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import link_targets
from linkgraph.operators.history import HISTORY_ROWS_SQL, distinct_revisions, link_changes
from linkgraph.operators.hotkeys import hot_keys, join_lookup
from linkgraph.operators.pages import LINKS_SQL
from linkgraph.session import cut_lineage

WEEK_SECONDS = 7 * 86400


def revert_links(revisions: DataFrame, within_seconds: int = WEEK_SECONDS) -> DataFrame:
    """(page_id, month, reverts, links): links removed from a page and restored soon after.

    A removal and the next restoration of the same link at most
    ``within_seconds`` apart are one revert, counted in the UTC month of the
    restoration.  Removals and restorations of a link alternate, so what
    precedes a restoration is its removal.  It is looked up within a time
    bucket and, for a bucket's first event, in the last earlier bucket, so one
    page or one contested link is spread over many tasks.
    """
    bucket = F.floor(F.unix_seconds("time_stamp") / F.lit(4 * within_seconds))
    events = link_changes(revisions).withColumn("bucket", bucket)
    inside = Window.partitionBy("page_id", "link", "bucket").orderBy("time_stamp", "revision_id")
    across = Window.partitionBy("page_id", "link").orderBy("bucket")
    last = events.groupBy("page_id", "link", "bucket").agg(F.max("time_stamp").alias("last"))
    last = last.select("page_id", "link", "bucket", F.lag("last").over(across).alias("before_bucket"))
    events = events.withColumn("before", F.lag("time_stamp").over(inside)).join(last, ["page_id", "link", "bucket"])
    removed = F.coalesce("before", "before_bucket")
    reverts = events.where(F.col("added") & (F.unix_seconds("time_stamp") - F.unix_seconds(removed) <= within_seconds))
    return reverts.groupBy("page_id", F.date_trunc("month", "time_stamp").alias("month")).agg(
        F.count(F.lit(1)).alias("reverts"), F.array_sort(F.collect_set("link")).alias("links")
    )


def freshness_over_time(history: DataFrame) -> DataFrame:
    """(month, articles, edited, mean_age_days) for every month from the first edit of an article to the last.

    The mean age at a month's end follows from the number of articles and the
    sum of their last edit times.  An article's first edit in a month adds to
    both; each later month with edits only moves the sum on by the time since
    its previous last edit.  A page is cut to one row per month before pages
    are put in order, however often it was edited.
    """
    edits = distinct_revisions(history).where((F.col("ns") == 0) & F.col("time_stamp").isNotNull())
    months = edits.groupBy("page_id", F.date_trunc("month", "time_stamp").alias("month")).agg(F.max(F.unix_seconds("time_stamp")).alias("last"))
    months = months.withColumn("previous", F.lag("last").over(Window.partitionBy("page_id").orderBy("month")))
    moved = (F.col("last") - F.coalesce("previous", F.lit(0))).cast("decimal(20,0)")
    changes = months.groupBy("month").agg(
        F.count(F.lit(1)).alias("edited"), F.count(F.when(F.col("previous").isNull(), 1)).alias("new"), F.sum(moved).alias("moved")
    )
    # A row per calendar month from here on: few enough for one task.
    every = changes.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL")
    every = every.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = every.join(changes, "month", "left").select(
        "month", F.sum("new").over(so_far).alias("articles"), F.coalesce("edited", F.lit(0)).alias("edited"), F.sum("moved").over(so_far).alias("last_edits")
    )
    end = F.unix_seconds(F.col("month") + F.expr("interval 1 month")).cast("decimal(20,0)")
    age = (end * F.col("articles") - F.col("last_edits")).cast("double")
    return totals.select("month", "articles", "edited", (age / F.col("articles") / 86400).alias("mean_age_days"))


def requested_dates(requests: DataFrame) -> DataFrame:
    """(as_of, place): the distinct valid ``end_date`` values as dates, numbered from 0 in order."""
    valid = F.when(F.col("end_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_timestamp("end_date", F.lit("yyyy-MM-dd")).cast("date"))
    dates = requests.select(valid.alias("as_of")).where("as_of IS NOT NULL").distinct()
    return dates.withColumn("place", F.row_number().over(Window.orderBy("as_of")) - 1)


def degrees_as_of(history: DataFrame, dates: DataFrame) -> DataFrame:
    """(as_of, page_id, page_title, time_stamp, in_degree): the degree table as it stood at each date's midnight.

    ``dates`` is a table of numbered dates as :func:`requested_dates` gives it.
    Every change of a link counts from the first date that sees it, so running
    sums over the dates at which something changed give a title's incoming
    links for whole spans of dates.  Spans of pages and of titles are joined,
    and single dates appear only in the rows returned.
    """
    revisions = distinct_revisions(history, {"links": link_targets(F.col("text"))})
    revisions = revisions.where((F.col("ns") == 0) & F.col("time_stamp").isNotNull() & ~F.col("deleted"))
    revisions = revisions.select("page_id", "title", "revision_id", "time_stamp", "links")

    # For each day the first date on or after it: a row per calendar day, so small enough to send to every task.
    earlier = F.coalesce(F.date_add(F.lag("as_of").over(Window.orderBy("as_of")), 1), F.col("as_of"))
    days = F.broadcast(dates.withColumn("earlier", earlier).select("place", F.explode(F.sequence("earlier", "as_of")).alias("day")))
    first_date = dates.agg(F.min("as_of")).first()[0]
    midnight = F.date_trunc("day", "time_stamp") == F.col("time_stamp")
    first_seen = F.greatest(F.when(midnight, F.to_date("time_stamp")).otherwise(F.date_add(F.to_date("time_stamp"), 1)), F.lit(first_date).cast("date"))

    def seen(rows: DataFrame) -> DataFrame:
        return rows.withColumn("day", first_seen).join(days, "day").drop("day")

    latest = F.max_by(F.struct("title", "time_stamp"), F.struct("time_stamp", "revision_id")).alias("state")
    states = seen(revisions.drop("links")).groupBy("page_id", "place").agg(latest)
    states = states.withColumn("until", F.lead("place").over(Window.partitionBy("page_id").orderBy("place")))

    changes = seen(link_changes(revisions)).groupBy("link", "place").agg(F.sum(F.when(F.col("added"), 1).otherwise(-1)).alias("change"))
    by_link = Window.partitionBy("link").orderBy("place")
    counts = changes.where("change != 0").select(
        "link", F.col("place").alias("link_from"), F.lead("place").over(by_link).alias("link_until"), F.sum("change").over(by_link).alias("in_degree")
    )

    both = states.join(counts.where("in_degree > 0"), F.col("state.title") == F.col("link"))
    both = both.withColumn("a", F.greatest("place", "link_from")).withColumn("b", F.coalesce(F.least("until", "link_until"), F.lit(dates.count())) - 1)
    rows = both.where("a <= b").select("page_id", "state", "in_degree", F.explode(F.sequence("a", "b")).alias("place"))
    return rows.join(F.broadcast(dates), "place").select(
        F.col("as_of").cast("timestamp").alias("as_of"), "page_id", F.col("state.title").alias("page_title"), F.col("state.time_stamp").alias("time_stamp"), "in_degree"
    )


def content_freshness(history: DataFrame) -> DataFrame:
    """(page_id, page_title, last_edit, content_since, idle_edits): since when each article has had its present text.

    The present text goes back to the first revision that had exactly this
    text; ``idle_edits`` later ones were undone or changed nothing.  Texts are
    compared by their SHA-256, so none is shuffled, and a page with very many
    revisions is counted in several tasks.
    """
    revisions = distinct_revisions(history, {"content": F.sha2(F.coalesce("text", F.lit("")), 256)})
    kept = revisions.where("ns = 0 AND time_stamp IS NOT NULL AND NOT deleted")
    kept = cut_lineage(kept.select("page_id", "title", "content", "revision_id", F.struct("time_stamp", "revision_id").alias("at")))
    texts = kept.groupBy("page_id", "content").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("title", "at").alias("title"))
    present = texts.groupBy("page_id").agg(F.max_by(F.struct("title", "first", "last"), "last").alias("present")).select("page_id", "present.*")
    after = join_lookup(kept.select("page_id", "revision_id", "at"), present.select("page_id", "first"), ["page_id"], hot_keys(kept, ["page_id"]), "revision_id")
    idle = after.where(F.col("at") > F.col("first")).groupBy("page_id").agg(F.count(F.lit(1)).alias("idle_edits"))
    return present.join(idle, "page_id", "left").select(
        "page_id",
        F.col("title").alias("page_title"),
        F.col("last.time_stamp").alias("last_edit"),
        F.col("first.time_stamp").alias("content_since"),
        F.coalesce("idle_edits", F.lit(0)).cast("bigint").alias("idle_edits"),
    )


# --- the same results in plain SQL (DuckDB) ----------------------------------

REVERT_LINKS_SQL = (
    "WITH "
    + HISTORY_ROWS_SQL
    + f""",
dated AS (
  SELECT page_id, time_stamp, {LINKS_SQL} AS links,
    lead(time_stamp) OVER (PARTITION BY page_id ORDER BY time_stamp, revision_id) AS next_ts,
    row_number() OVER (PARTITION BY page_id ORDER BY time_stamp, revision_id) AS seq
  FROM revisions WHERE time_stamp IS NOT NULL AND NOT deleted),
pairs AS (SELECT page_id, unnest(links) AS link, seq, next_ts, time_stamp FROM dated),
gaps AS (
  SELECT page_id, link, next_ts AS removed, seq, lead(seq) OVER w AS next_seq, lead(time_stamp) OVER w AS restored
  FROM pairs WINDOW w AS (PARTITION BY page_id, link ORDER BY seq))
SELECT page_id, date_trunc('month', restored) AS month, count(*) AS reverts, list_sort(list_distinct(list(link))) AS links
FROM gaps WHERE next_seq > seq + 1 AND epoch(restored) - epoch(removed) <= 604800
GROUP BY page_id, date_trunc('month', restored)"""
)

FRESHNESS_OVER_TIME_SQL = (
    "WITH "
    + HISTORY_ROWS_SQL.replace("SELECT page_id, title,", "SELECT page_id, ns, title,", 1)
    + """,
edits AS (SELECT page_id, time_stamp FROM revisions WHERE ns = 0 AND time_stamp IS NOT NULL),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(time_stamp)), date_trunc('month', max(time_stamp)), INTERVAL 1 MONTH)) AS month FROM edits),
ages AS (
  SELECT month, page_id, max(time_stamp) AS last FROM months JOIN edits ON time_stamp < month + INTERVAL 1 MONTH GROUP BY month, page_id)
SELECT month, count(*) AS articles, count(*) FILTER (WHERE last >= month) AS edited,
  avg(epoch(month + INTERVAL 1 MONTH) - epoch(last)) / 86400 AS mean_age_days
FROM ages GROUP BY month"""
)

DEGREES_AS_OF_SQL = (
    "WITH "
    + HISTORY_ROWS_SQL.replace("SELECT page_id, title,", "SELECT page_id, ns, title,", 1)
    + f""",
dates AS (
  SELECT DISTINCT try_strptime(end_date, '%Y-%m-%d') AS as_of FROM range_requests
  WHERE regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(end_date, '%Y-%m-%d') IS NOT NULL),
kept AS (SELECT page_id, title, revision_id, time_stamp, {LINKS_SQL} AS links FROM revisions WHERE ns = 0 AND time_stamp IS NOT NULL AND NOT deleted),
states AS (
  SELECT as_of, page_id, arg_max((title, time_stamp, links), (time_stamp, revision_id)) AS s
  FROM dates JOIN kept ON time_stamp <= as_of GROUP BY as_of, page_id),
counts AS (SELECT as_of, link, count(*) AS in_degree FROM (SELECT as_of, unnest(s[3]) AS link FROM states) GROUP BY as_of, link)
SELECT as_of, page_id, s[1] AS page_title, s[2] AS time_stamp, in_degree
FROM states JOIN counts USING (as_of) WHERE link = s[1]"""
)

CONTENT_FRESHNESS_SQL = (
    "WITH "
    + HISTORY_ROWS_SQL.replace("SELECT page_id, title,", "SELECT page_id, ns, title,", 1)
    + """,
kept AS (
  SELECT page_id, title, (time_stamp, revision_id) AS moment, coalesce("text", '') AS body
  FROM revisions WHERE ns = 0 AND time_stamp IS NOT NULL AND NOT deleted),
present AS (SELECT page_id, arg_max((title, moment, body), moment) AS p FROM kept GROUP BY page_id),
origins AS (SELECT page_id, any_value(p) AS p, min(moment) AS origin FROM kept JOIN present USING (page_id) WHERE body = p[3] GROUP BY page_id)
SELECT page_id, any_value(p[1]) AS page_title, any_value(p[2][1]) AS last_edit, any_value(origin[1]) AS content_since,
  count(*) FILTER (WHERE moment > origin) AS idle_edits
FROM kept JOIN origins USING (page_id) GROUP BY page_id"""
)
