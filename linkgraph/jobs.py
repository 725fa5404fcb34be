"""Named queries over a folder of tables, one function per query.

Each function takes ``(spark, base)`` where ``base`` is a folder holding the
input tables as ``<name>.parquet`` (``wiki_pages``, ``revision_history``,
``dump_index``, ``title_searches``, ``range_requests``), and returns a lazy
DataFrame.  Jobs that store tables take an extra output folder; see
:mod:`linkgraph.plans`.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import category_names, namespace_aware_targets, normalized_targets
from linkgraph.operators import changes as ch
from linkgraph.operators import degrees as deg
from linkgraph.operators import graph as gr
from linkgraph.operators import harvest as hv
from linkgraph.operators import history as hist
from linkgraph.operators import links as lk
from linkgraph.operators import pages as pg
from linkgraph.operators import related as rel
from linkgraph.operators import reports as rp
from linkgraph.operators import search as se
from linkgraph.operators import sketches as sk
from linkgraph.operators import timeline as tl
from linkgraph.plans import history as hplan
from linkgraph.plans import ingest as ing
from linkgraph.plans import publish as pub
from linkgraph.plans.manifest import write_manifest
from linkgraph.plans.store import Store, scratch_store
from linkgraph.schemas import HISTORY_ROW, PAGE_ROW
from linkgraph.session import cut_lineage, ensure_utc
from linkgraph.sources.tables import read_table
from linkgraph.sources.xml import read_dump_shards, read_history


def _raw(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "wiki_pages", PAGE_ROW)


def _articles(spark: SparkSession, base: str, reuse: bool = False, **kwargs) -> DataFrame:
    """Current articles with links.

    With ``reuse`` (jobs that read the articles more than once, e.g. to count
    links and then join the counts back) the table is checkpointed for this
    call: every branch of the plan reads the same result, so the page text is
    scanned and its links extracted once, not once per branch.  The rows hold
    link arrays only, no text.  A later call reads its input afresh.
    """
    articles = pg.current_articles(_raw(spark, base), **kwargs)
    return cut_lineage(articles) if reuse else articles


def _pages(spark: SparkSession, base: str, with_links: bool = False) -> DataFrame:
    """Current pages of every namespace, checkpointed for jobs that read them twice."""
    return cut_lineage(pg.current_pages(_raw(spark, base), with_links=with_links))


# --- raw rows --------------------------------------------------------------


def main_articles(spark: SparkSession, base: str) -> DataFrame:
    """Parsed rows of main-namespace, non-redirect pages; every copy and version kept."""
    return pg.main_articles(_raw(spark, base))


def article_text(spark: SparkSession, base: str) -> DataFrame:
    """Each main-article row flattened to its newest revision: ids, raw and parsed time, text."""
    return pg.article_text(_raw(spark, base))


def page_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (page id, title, last edit) combinations among main-article rows, before deduplication."""
    return pg.page_catalog(_raw(spark, base))


def read_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every revision element as its own row (any namespace, no page id), with a deleted flag."""
    return pg.read_revisions(_raw(spark, base))


def quarantine_bad_pages(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Store the rows a load must not use, whole and with the first reason that applies; return ids and reasons."""
    store = _store(spark, "quarantine", store)
    ing.quarantine(_raw(spark, base), store)
    return store.read("quarantine").select("id", "shard", "loaded_at", "reason")


def dedupe_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per page id: the newest version, of every namespace, redirects included."""
    return pg.dedupe_pages(_raw(spark, base))


def namespace_census(spark: SparkSession, base: str) -> DataFrame:
    """Current pages per namespace and redirect flag: a profile of what a dump holds."""
    return pg.namespace_census(_raw(spark, base))


def shard_overlap_report(spark: SparkSession, base: str) -> DataFrame:
    """Pages loaded more than once, with copy, shard and version counts and the revision kept."""
    return pg.shard_overlap_report(_raw(spark, base))


def dump_changes(spark: SparkSession, base: str) -> DataFrame:
    """Articles edited, renamed or turned into redirects between the two newest dumps, and how their links changed."""
    return ch.dump_changes(_raw(spark, base))


# --- articles and links ----------------------------------------------------


def title_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Article id to title dictionary used to turn link targets into page ids."""
    return pg.title_lookup(_articles(spark, base))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Each current article's sorted set of link targets."""
    return lk.extract_links(_articles(spark, base))


def out_degree(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct link targets per article, existing or not."""
    return lk.out_degree(_articles(spark, base))


def link_edges(spark: SparkSession, base: str) -> DataFrame:
    """One (article, target) edge per distinct link."""
    return lk.link_edges(_articles(spark, base))


def link_counts(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Counts per target string, stored as the link-count table."""
    return ing.store_link_counts(_articles(spark, base), _store(spark, "link-counts", store))


def top_link_targets(spark: SparkSession, base: str) -> DataFrame:
    """The ten most linked-to target strings, existing pages or not."""
    return lk.top_link_targets(_articles(spark, base))


def link_preview(spark: SparkSession, base: str) -> DataFrame:
    """First 100 link targets of each article as a comma-separated preview."""
    return lk.link_preview(_articles(spark, base))


def page_permalinks(spark: SparkSession, base: str) -> DataFrame:
    """A stable ?curid= permalink for each article."""
    return lk.page_permalinks(_articles(spark, base))


def extract_link_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every raw [[...]] token of each article in text order, repeats kept."""
    return lk.link_token_rows(_articles(spark, base, article_columns=lk.token_columns()))


def token_counts(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Raw token occurrences, replacing the stored token-count table."""
    counts = lk.token_counts(_articles(spark, base, article_columns=lk.token_columns()))
    return ing.store_token_counts(counts, _store(spark, "token-counts", store))


def extract_links_namespace_aware(spark: SparkSession, base: str) -> DataFrame:
    """Link targets dropping only namespace and interlanguage links, not every colon."""
    cols = {"aware_links": namespace_aware_targets(F.col("text"))}
    return _articles(spark, base, article_columns=cols).select("page_id", F.col("aware_links").alias("links"))


def extract_links_normalized(spark: SparkSession, base: str) -> DataFrame:
    """Link targets normalised as titles are written, then deduplicated."""
    cols = {"normal_links": normalized_targets(F.col("text"))}
    return _articles(spark, base, article_columns=cols).select("page_id", F.col("normal_links").alias("links"))


# --- degrees -----------------------------------------------------------------


def page_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Articles with out- and in-degree; articles nobody links to are left out."""
    return deg.page_degrees(_articles(spark, base, reuse=True))


def page_degrees_with_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Degrees of every article, 0 incoming links included."""
    return deg.page_degrees_with_orphans(_articles(spark, base, reuse=True))


def resolve_edges(spark: SparkSession, base: str) -> DataFrame:
    """Links turned into (source id, target id) pairs where the target title is an article."""
    return deg.resolve_edges(_articles(spark, base, reuse=True))


def citation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Incoming resolved edges per target article id."""
    return deg.citation_counts(_articles(spark, base, reuse=True))


def page_degrees_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Degrees attached by resolved page id; the same rows as the title-based join."""
    return deg.page_degrees_by_id(_articles(spark, base, reuse=True))


def incoming_links(spark: SparkSession, base: str) -> DataFrame:
    """For every linked-to article, the sorted titles of the articles linking to it."""
    return deg.incoming_links(_articles(spark, base, reuse=True))


def orphan_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles no article links to, for editors to connect."""
    return deg.orphan_articles(_articles(spark, base, reuse=True))


def wanted_pages(spark: SparkSession, base: str) -> DataFrame:
    """Link targets naming no namespace-0 page (red links), by how many articles want them."""
    pages = _pages(spark, base, with_links=True)
    return deg.wanted_pages(pages, pg.articles_of(pages).withColumn("out_degree", F.size("links")))


def dead_end_articles(spark: SparkSession, base: str) -> DataFrame:
    """Articles without outgoing links."""
    return deg.dead_end_articles(_articles(spark, base))


def self_links(spark: SparkSession, base: str) -> DataFrame:
    """Articles linking to their own title."""
    return deg.self_links(_articles(spark, base))


def reciprocal_links(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of articles linking to each other."""
    return deg.reciprocal_links(_articles(spark, base, reuse=True))


def page_degrees_via_redirects(spark: SparkSession, base: str) -> DataFrame:
    """In-degree where a link to a redirect credits the redirect's target article."""
    pages = _pages(spark, base, with_links=True)
    return deg.page_degrees_via_redirects(pages, pg.articles_of(pages))


def case_variant_targets(spark: SparkSession, base: str) -> DataFrame:
    """Targets that miss an article title only by case, underscores or spacing."""
    return deg.case_variant_targets(_articles(spark, base, reuse=True))


def redirect_map(spark: SparkSession, base: str) -> DataFrame:
    """Every current redirect with its target title and target article."""
    from linkgraph.operators.redirects import redirect_map as build

    return build(_pages(spark, base))


def resolve_redirect_chains(spark: SparkSession, base: str) -> DataFrame:
    """Redirect chains followed to their final article; broken and circular chains flagged."""
    from linkgraph.operators.redirects import resolve_redirect_chains as build

    return build(_pages(spark, base))


# --- reports -----------------------------------------------------------------


def edited_between(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """Articles last edited in a date range (inclusive midnights)."""
    return rp.edited_between(_articles(spark, base), start, end).select("page_id", "page_title", "time_stamp")


def stale_popular_pages(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """The 100 most linked-to articles last edited in a date range: the dashboard's main table."""
    return rp.stale_popular_pages(deg.page_degrees(_articles(spark, base, reuse=True)), start, end)


def monthly_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Articles by month of last edit, linked or not."""
    return rp.monthly_freshness(_articles(spark, base))


def daily_freshness(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """Articles per day of last edit in a date range; the earliest 20 days."""
    return rp.daily_freshness(_articles(spark, base), start, end)


def random_pages(spark: SparkSession, base: str) -> DataFrame:
    """A reproducible random article, independent of partitioning."""
    return rp.random_pages(_articles(spark, base))


def staleness_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Articles, linked articles and incoming links by year of last edit."""
    return rp.staleness_by_year(deg.with_in_degree(_articles(spark, base, reuse=True), keep_unlinked=True))


def top_stale_per_year(spark: SparkSession, base: str) -> DataFrame:
    """The ten most linked-to articles of each year of last edit."""
    return rp.top_stale_per_year(deg.page_degrees(_articles(spark, base, reuse=True)))


def in_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Articles per incoming-link count: how skewed popularity is."""
    return rp.in_degree_histogram(deg.with_in_degree(_articles(spark, base, reuse=True), keep_unlinked=True))


def category_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Articles and incoming links per category and year of last edit."""
    cols = {"categories": category_names(F.col("text"))}
    articles = _articles(spark, base, reuse=True, article_columns=cols)
    return rp.category_freshness(deg.with_in_degree(articles, keep_unlinked=True))


def _searches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "title_searches")


def find_page(spark: SparkSession, base: str) -> DataFrame:
    """Searched titles that name a linked-to article exactly, with its degrees."""
    return rp.find_page(deg.page_degrees(_articles(spark, base, reuse=True)), _searches(spark, base))


def answer_title_searches(spark: SparkSession, base: str) -> DataFrame:
    """Every logged search answered with the matching article's degrees, preview and permalink."""
    articles = _articles(spark, base, reuse=True)
    degrees = deg.with_in_degree(articles)
    return rp.answer_title_searches(degrees, _searches(spark, base))


def search_miss_report(spark: SparkSession, base: str) -> DataFrame:
    """Searches matching no title exactly, how often, and a suggested title."""
    return rp.search_miss_report(_articles(spark, base, reuse=True), _searches(spark, base))


def stale_popular_by_request(spark: SparkSession, base: str) -> DataFrame:
    """The 100 most linked-to articles for every logged dashboard date range."""
    degrees = cut_lineage(deg.page_degrees(_articles(spark, base, reuse=True)))
    return rp.stale_popular_by_request(degrees, read_table(spark, base, "range_requests"))


def daily_freshness_by_request(spark: SparkSession, base: str) -> DataFrame:
    """The daily chart of last edits for every logged dashboard date range."""
    return rp.daily_freshness_by_request(_articles(spark, base), read_table(spark, base, "range_requests"))


def stale_searched_pages(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """Articles last edited in a date range that readers search for, with the number of searches."""
    return rp.stale_searched_pages(deg.page_degrees(_articles(spark, base, reuse=True)), _searches(spark, base), start, end)


def link_rank_top(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """The 100 articles of a date range with the highest link rank, next to their place by incoming links."""
    articles = _articles(spark, base, reuse=True)
    return rp.link_rank_top(gr.link_rank(articles), cut_lineage(deg.page_degrees_with_orphans(articles)), start, end)


def stale_link_targets(spark: SparkSession, base: str, start: str = rp.DEFAULT_START, end: str = rp.DEFAULT_END) -> DataFrame:
    """Links of popular stale articles that point to a redirect or to no page, so editors can fix them."""
    return rel.stale_link_targets(_pages(spark, base, with_links=True), start, end)


def co_cited_articles(spark: SparkSession, base: str) -> DataFrame:
    """Related articles: pairs that largely the same articles link to."""
    return rel.co_cited_articles(_articles(spark, base, reuse=True))


def suggest_titles(spark: SparkSession, base: str, typed: DataFrame) -> DataFrame:
    """Every article whose title is within two edits of a ``typed`` string."""
    return rel.suggest_titles(typed, _articles(spark, base, reuse=True))


def freshness_cube(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """For every range of months, the articles last edited then and about how many titles they link to.

    One summary per month is stored; all ranges are answered from these.
    """
    return rel.freshness_cube(_store(spark, "month-summaries", store).write("month_summaries", rel.month_summaries(_articles(spark, base, reuse=True))))


# --- history dumps ---------------------------------------------------------


def _history(spark: SparkSession, base: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base, "revision_history", HISTORY_ROW)


def revision_text(spark: SparkSession, base: str) -> DataFrame:
    """The text body of every history revision."""
    return hist.revision_text(_history(spark, base))


def ingest_history_dump(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Store flat revisions and link lifetimes; return the stored revisions."""
    revisions, _ = hplan.ingest_history_dump(_history(spark, base), _store(spark, "history", store))
    return revisions


def _lifetime_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Collapsed, dated revisions with links, checkpointed for the two branches that read them (no text)."""
    return cut_lineage(hist.lifetime_revisions(_history(spark, base)))


def link_lifetimes(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Link lifetimes, stored as the table keyed by (article_id, link_name)."""
    revisions = _lifetime_revisions(spark, base)
    return hplan.store_link_lifetimes(revisions, _store(spark, "lifetimes", store))


def link_churn_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Links added and removed per month across a history dump."""
    return hist.link_churn_monthly(hist.link_lifetimes(_lifetime_revisions(spark, base)))


def revision_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per page: revisions, first and last edit, deleted revisions."""
    return hist.revision_activity(_history(spark, base))


def current_from_history(spark: SparkSession, base: str) -> DataFrame:
    """Each page's newest revision rebuilt from a history dump, with its out-degree."""
    return hist.current_from_history(_history(spark, base))


def revert_links(spark: SparkSession, base: str) -> DataFrame:
    """Edit wars over links: links removed and restored within a week, per page and month."""
    return tl.revert_links(_lifetime_revisions(spark, base))


def freshness_over_time(spark: SparkSession, base: str) -> DataFrame:
    """Month by month, how many articles there were and how long ago they were last edited on average."""
    return tl.freshness_over_time(_history(spark, base))


def degrees_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Each article's last edit and incoming links as they stood on every date that readers asked for."""
    return tl.degrees_as_of(_history(spark, base), cut_lineage(tl.requested_dates(read_table(spark, base, "range_requests"))))


def content_freshness(spark: SparkSession, base: str) -> DataFrame:
    """Since when each article has had its present text, and how many later edits came to nothing."""
    return tl.content_freshness(_history(spark, base))


# --- dump manifests ----------------------------------------------------------


def _listings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dump_index")


def harvest_hrefs(spark: SparkSession, base: str) -> DataFrame:
    """Double-quoted hrefs of every anchor tag in the mirror's listing pages."""
    return hv.harvest_hrefs(_listings(spark, base))


def match_resources(spark: SparkSession, base: str) -> DataFrame:
    """Current-dump shard names found inside the harvested hrefs."""
    return hv.match_resources(hv.harvest_hrefs(_listings(spark, base)))


def build_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shard URLs, sorted."""
    return hv.build_manifest(hv.match_resources(hv.harvest_hrefs(_listings(spark, base))))


def manifest_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Each manifest URL with its storage destination."""
    manifest = hv.build_manifest(hv.match_resources(hv.harvest_hrefs(_listings(spark, base))))
    return hv.manifest_destinations(manifest)


def harvest_dump_manifest(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """(name, url, destination) per shard; the URLs are also written as sorted text lines."""
    path = path or f"{_store(spark, 'manifest', None).root}/manifest.txt"
    return write_manifest(_listings(spark, base), path)


# --- estimates -----------------------------------------------------------------


def approx_distinct_targets(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct link targets (HyperLogLog)."""
    return sk.approx_distinct_targets(_articles(spark, base))


def approx_top_link_targets(spark: SparkSession, base: str) -> DataFrame:
    """Most linked-to targets from bounded-memory summaries, with a count error bound."""
    return sk.approx_top_link_targets(_articles(spark, base))


def approx_edit_age_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated quantiles of articles' last-edit times."""
    return sk.approx_edit_age_quantiles(_articles(spark, base))


# --- graph algorithms ---------------------------------------------------------


def link_rank(spark: SparkSession, base: str) -> DataFrame:
    """Stationary link-following probability of each article (PageRank)."""
    return gr.link_rank(_articles(spark, base, reuse=True))


def hops_from_page(spark: SparkSession, base: str) -> DataFrame:
    """Shortest link distance from the most linked-to article."""
    return gr.hops_from_page(_articles(spark, base, reuse=True))


def link_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected clusters of the link graph, ignoring direction."""
    return gr.link_components(_articles(spark, base, reuse=True))


def link_core(spark: SparkSession, base: str) -> DataFrame:
    """How densely each article is embedded: its number of neighbours and its core number."""
    return gr.link_core(_articles(spark, base, reuse=True))


# --- loads that store tables ---------------------------------------------------
# Without a store of their own, these write to a new folder under the
# session's shared checkpoint folder and return what they stored.


def _store(spark: SparkSession, name: str, store: Store | None) -> Store:
    return store if store is not None else scratch_store(spark, name)


def search_articles(spark: SparkSession, base: str, store: Store | None = None, first: int = 10) -> DataFrame:
    """Index the words of all articles and answer every logged search with the articles that have all its words.

    The index stays in the store as ``article_words``, beside ``article_titles``;
    :func:`linkgraph.operators.search.search_articles` answers later searches from them.
    """
    store = _store(spark, "search", store)
    linked = deg.with_in_degree(_articles(spark, base, reuse=True), keep_unlinked=True)
    titles = store.write("article_titles", linked.select("page_id", "page_title", "in_degree"))
    # Words are as large as the texts: they go into the index straight away and are joined with nothing.
    worded = _articles(spark, base, article_columns={"words": se.words_of(F.col("text"))})
    index = store.write("article_words", se.word_index(worded.select("page_id", "page_title", "words")))
    return se.search_articles(_searches(spark, base), index, titles, first)


def ingest_current_dump(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Load a current dump: quarantine bad rows, keep newest versions, store pages, edges and counts."""
    return ing.ingest_current_dump(_raw(spark, base), _store(spark, "ingest", store))


def load_dump_files(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Load XML dump shards into stored pages, edges, link counts and page degrees; return the degrees.

    ``base`` is the folder of the shards (plain or bzip2), or a pattern that names them.
    The parsed rows are stored too, as ``page_rows``: the load reads them several
    times, and parsing takes far longer than reading.
    """
    ensure_utc(spark)
    store = _store(spark, "dump-files", store)
    raw = store.write("page_rows", read_dump_shards(spark, base).withColumn("loaded_at", F.lit(datetime.now(timezone.utc))))
    ing.ingest_current_dump(raw, store)
    return ing.build_page_degrees(store)


def load_history_files(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Load XML history dumps into the table ``revision_rows``, which :func:`ingest_history_dump` can load; return its rows flat.

    ``base`` is the folder of the files (plain or bzip2), or a pattern that names them.
    """
    ensure_utc(spark)
    rows = _store(spark, "history-files", store).write("revision_rows", read_history(spark, base))
    deleted = F.col("text._deleted").isNotNull()
    return rows.select(
        "page_id", "ns", "title", "revision_id", "parent_id", "timestamp", F.when(~deleted, F.col("text._VALUE")).alias("text"), deleted.alias("deleted"), "shard"
    )


def build_page_degrees(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Build the dashboard's degree table from stored pages and counts, partitioned by year."""
    store = _store(spark, "degrees", store)
    if not store.exists("pages"):
        ing.ingest_current_dump(_raw(spark, base), store)
    return ing.build_page_degrees(store)


def merge_batches(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Merge loads one at a time into stored pages, then recount: equal to one load of everything."""
    return ing.merge_batches(_raw(spark, base), _store(spark, "merge", store))


def publish_jdbc_tables(spark: SparkSession, base: str, url: str | None = None) -> DataFrame:
    """Publish pages, edges, link counts and page degrees; read degrees back.

    Without a URL the tables go to an in-memory Derby database inside this
    Spark process, which only this process can see.
    """
    store = _store(spark, "publish", None)
    ing.ingest_current_dump(_raw(spark, base), store)
    ing.build_page_degrees(store)
    url = url or f"jdbc:derby:memory:{store.root.rsplit('/', 1)[-1]};create=true"
    pub.publish_store(store, url)
    return pub.read_published(spark, url, "page_degrees")


def quarantine_report(spark: SparkSession, base: str, store: Store | None = None) -> DataFrame:
    """Store bad rows with their raw record; return counts per reason and shard."""
    return ing.quarantine(_raw(spark, base), _store(spark, "quarantine", store))
