"""Full-text search against plain Python that looks at every article for every query."""

import random
import unicodedata

import pytest
import regex

from linkgraph import jobs
from linkgraph.plans.store import scratch_store
from tables_support import data_dir


def words(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{N}]+", unicodedata.normalize("NFC", text or "").lower()))


def answers(articles, queries, first):
    """``articles`` as (page_id, title, text, in_degree)."""
    split = [(page, title, words(title), words(title) | words(text), links) for page, title, text, links in articles]
    for query in {q for q in queries if q is not None}:
        asked = words(query)
        found = sorted((not asked <= short, -links, page, title) for page, title, short, full, links in split if asked and asked <= full)
        for rank, (_, links, page, title) in enumerate(found[:first], 1):
            yield query, rank, page, title, -links


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_logged_searches(spark, scale):
    base, store = data_dir(scale), scratch_store(spark, "search")
    degrees = {r.page_id: r.in_degree for r in jobs.page_degrees_with_orphans(spark, base).collect()}
    texts = {(r.page_id, r.revision_id): r.text for r in jobs.article_text(spark, base).collect() if r.text is not None}
    newest = {r.page_id: r for r in jobs.dedupe_pages(spark, base).collect()}
    articles = [(p, newest[p].page_title, texts.get((p, newest[p].revision_id)), n) for p, n in degrees.items()]
    queries = [r.query for r in spark.read.parquet(f"{base}/title_searches.parquet").select("query").collect()]
    got = sorted(map(tuple, jobs.search_articles(spark, base, store).collect()))
    assert got == sorted(answers(articles, queries, 10)) and got
    assert store.read("article_words").count() > len(articles)
