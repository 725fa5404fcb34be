"""Golden cases on small inputs built here, including deliberately odd text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from linkgraph.functions.times import parse_wiki_time, strict_date
from linkgraph.functions.wikitext import link_targets, link_tokens, namespace_aware_targets, normalized_targets
from linkgraph.operators import degrees as deg
from linkgraph.operators import harvest as hv
from linkgraph.operators import links as lk
from linkgraph.operators import reports as rp
from linkgraph.operators.pages import current_articles, current_pages
from linkgraph.schemas import PAGE_ROW

# Link-rule vectors: text -> sorted targets.  The texts are made up.
LINK_VECTORS = [
    ("[[A]] [[B]]", ["A", "B"]),
    ("[[A]] [[A|x]] [[A]]", ["A"]),
    ("[[A|b|c]]", ["A"]),
    ("[[Category:X]] [[fr:X]]", []),
    ("[[Alien: Covenant]]", []),
    ("[[A|at 10:30]]", []),
    ("[[File:x.png|see [[B]]]]", ["B"]),
    ("[[A#H]] [[#H]]", ["#H", "A#H"]),
    ("[[a_b]] [[A b]] [[ A b ]]", [" A b ", "A b", "a_b"]),
    ("[[|x]]", [""]),
    ("[[]] [A] [[A", []),
    ("[[[A]]]", ["A"]),
    ("[[A\nB]]", ["A\nB"]),
    ("<!-- [[A]] --><nowiki>[[B]]</nowiki>{{t|[[C]]}}", ["A", "B", "C"]),
    ("[[Zürich]] [[東京]]", ["Zürich", "東京"]),
    ("[[A|b [c] d]]", []),
    ("", []),
    (None, []),
]


def _texts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")


def test_link_vectors(spark):
    df = _texts(spark, [t for t, _ in LINK_VECTORS]).select("i", link_targets(F.col("text")).alias("links"))
    got = {r.i: r.links for r in df.collect()}
    assert [got[i] for i in range(len(LINK_VECTORS))] == [want for _, want in LINK_VECTORS]


def test_tokens_keep_brackets_labels_and_repeats(spark):
    df = _texts(spark, ["[[A]] x [[A|b]] [[Category:C]] [[A]]", None])
    got = [r.t for r in df.select(link_tokens(F.col("text")).alias("t")).orderBy(F.size("t")).collect()]
    assert got == [[], ["[[A]]", "[[A|b]]", "[[Category:C]]", "[[A]]"]]


def test_namespace_aware_rules(spark):
    text = "[[Alien: Covenant]] [[A|at 10:30]] [[Category:X]] [[fr:Y]] [[TALK:Z]] [[En:Q]] [[abcd:R]] [[en]]"
    got = _texts(spark, [text]).select(namespace_aware_targets(F.col("text")).alias("l")).first().l
    assert got == ["A", "Alien: Covenant", "En:Q", "abcd:R", "en"]


def test_normalized_rules(spark):
    text = "[[a_b]] [[ A b ]] [[A b#Top]] [[#only]] [[ü x]] [[a  _b]]"
    got = _texts(spark, [text]).select(normalized_targets(F.col("text")).alias("l")).first().l
    assert got == ["A b", "Ü x"]


def test_time_parsing(spark):
    df = spark.createDataFrame(
        [("2019-06-01T10:00:00Z",), ("2011-02-30T25:61:00Z",), ("",), ("0000-00-00T00:00:00Z",), ("2014-07-03 10:00",), (None,)],
        "t string",
    )
    got = [r.p for r in df.select(parse_wiki_time(F.col("t")).alias("p")).collect()]
    assert got[0] == dt.datetime(2019, 6, 1, 10, 0) and got[1:] == [None] * 5
    dates = spark.createDataFrame([("2008-01-01",), ("2008/01/01",), ("2008-01-01T00:00",), ("2008-02-30",)], "d string")
    got = [r.p for r in dates.select(strict_date(F.col("d")).alias("p")).collect()]
    assert got == [dt.datetime(2008, 1, 1), None, None, None]


def _pages(spark, rows):
    """Page rows in the stored shape; the pages are made up."""
    def row(pid, title, ts, text, ns=0, redirect=None, rid=None, loaded="2019-06-22 00:00:00", shard="s1"):
        return Row(
            id=pid,
            ns=ns,
            title=title,
            redirect=None if redirect is None else Row(_title=redirect),
            revision=[Row(id=rid or pid * 10, timestamp=ts, text=Row(_VALUE=text, _deleted=None))],
            _corrupt_record=None,
            shard=shard,
            loaded_at=dt.datetime.fromisoformat(loaded),
        )

    return spark.createDataFrame([row(*r) if isinstance(r, tuple) else row(**r) for r in rows], PAGE_ROW)


def test_two_page_example(spark):
    raw = _pages(spark, [(1, "X", "2019-01-05T00:00:00Z", "[[Y]] [[Z]]"), (2, "Y", "2018-01-05T00:00:00Z", "[[X]] [[Z]]")])
    articles = current_articles(raw)
    degrees = {r.page_id: (r.out_degree, r.in_degree) for r in deg.page_degrees(articles).collect()}
    assert degrees == {1: (2, 1), 2: (2, 1)}
    counts = {r.link: r.in_degree for r in lk.link_counts(articles).collect()}
    assert counts == {"X": 1, "Y": 1, "Z": 2}
    incoming = {r.page_id: r.incoming for r in deg.incoming_links(articles).collect()}
    assert incoming == {1: ["Y"], 2: ["X"]}


def test_newer_version_turned_redirect_drops_article(spark):
    raw = _pages(
        spark,
        [
            (1, "X", "2019-01-05T00:00:00Z", "[[Y]]"),
            dict(pid=1, title="X", ts="2019-07-05T00:00:00Z", text="#REDIRECT [[Y]]", redirect="Y", rid=99, loaded="2019-07-22 00:00:00"),
            (2, "Y", "2018-01-05T00:00:00Z", "[[X]]"),
            (2, "Y", "2018-01-05T00:00:00Z", "[[X]]"),
        ],
    )
    articles = current_articles(raw)
    assert sorted(r.page_id for r in articles.collect()) == [2]
    assert lk.link_counts(articles).collect() == [Row(link="X", in_degree=1)]
    pages = {r.page_id: r.is_redirect for r in current_pages(raw).collect()}
    assert pages == {1: True, 2: False}


def test_stale_popular_bounds_are_midnight(spark):
    raw = _pages(
        spark,
        [
            (1, "A", "2018-03-05T00:00:00Z", "[[B]] [[C]]"),
            (2, "B", "2018-03-05T23:59:59Z", "[[A]] [[C]]"),
            (3, "C", "2007-12-31T23:59:59Z", "[[A]]"),
        ],
    )
    degrees = deg.page_degrees(current_articles(raw))
    top = rp.stale_popular_pages(degrees, "2008-01-01", "2018-03-05").collect()
    assert [(r.rank, r.page_id) for r in top] == [(1, 1)]
    with pytest.raises(ValueError):
        rp.stale_popular_pages(degrees, "2008-01-01", None)


def test_range_requests_match_a_direct_filter(spark):
    raw = _pages(
        spark,
        [(i, f"T{i}", f"20{10 + i % 9:02d}-0{1 + i % 9}-0{1 + i % 7}T00:00:00Z", f"[[T{(i * 7) % 40}]] [[T{(i * 3) % 40}]]") for i in range(1, 40)],
    )
    degrees = deg.page_degrees(current_articles(raw))
    requests = spark.createDataFrame(
        [(1, "2010-01-01", "2019-01-01"), (2, "2012-03-04", "2012-03-04"), (3, "2015-01-01", "2011-01-01"), (4, None, "2012-01-01"), (5, "2011/01/01", "2012-01-01"), (6, "2011-02-02", "2013-04-05")],
        "request_id long, start_date string, end_date string",
    )
    got = {(r.request_id, r.rank): r.page_id for r in rp.stale_popular_by_request(degrees, requests, k=5).collect()}
    rows = degrees.collect()
    want = {}
    for rid, s, e in [(1, "2010-01-01", "2019-01-01"), (2, "2012-03-04", "2012-03-04"), (6, "2011-02-02", "2013-04-05")]:
        lo, hi = dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e)
        inside = sorted((r for r in rows if lo <= r.time_stamp <= hi), key=lambda r: (-r.in_degree, r.page_id))[:5]
        want.update({(rid, i + 1): r.page_id for i, r in enumerate(inside)})
    assert got == want


def test_html_listing(spark):
    html = "\n".join(
        [
            '<a href="../">../</a>',
            '<a href="lorawiki-20190601-pages-meta-current1.xml-p1p9.bz2">shard</a>',
            '<a href="lorawiki-20190601-pages-meta-current1.xml-p1p9.bz2-rss.xml">feed</a>',
            '<A class="f" href="lorawiki-20190601-pages-meta-current2.xml-p10p19.bz2">shard</A>',
            '<a href="lorawiki-20190601-pages-meta-history1.xml-p1p9.bz2">history</a>',
            "<a href='lorawiki-20190601-pages-meta-current3.xml-p20p29.bz2'>single quotes</a>",
            '<a\nhref="lorawiki-20190601-pages-meta-current4.xml-p1p2.bz2">no space</a>',
            '<a name="x">anchor</a>',
        ]
    )
    listings = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    hrefs = hv.harvest_hrefs(listings)
    assert hrefs.count() == 5
    names = [r.name for r in hv.match_resources(hrefs).collect()]
    assert len(names) == 3
    manifest = [r.url for r in hv.build_manifest(hv.match_resources(hrefs)).collect()]
    assert manifest == [
        "https://dumps.lorawiki.example/lorawiki/20190601/lorawiki-20190601-pages-meta-current1.xml-p1p9.bz2",
        "https://dumps.lorawiki.example/lorawiki/20190601/lorawiki-20190601-pages-meta-current2.xml-p10p19.bz2",
    ]
    dest = sorted(r.destination for r in hv.manifest_destinations(hv.build_manifest(hv.match_resources(hrefs))).collect())
    assert dest == ["store://wiki-current/current1.xml-p1p9.bz2", "store://wiki-current/current2.xml-p10p19.bz2"]


def test_title_lookup_takes_titles_literally(spark):
    # Made-up titles with quotes and SQL-looking text.
    raw = _pages(
        spark,
        [
            (1, "O'Neil", "2018-01-01T00:00:00Z", "[[x' OR '1'='1]]"),
            (2, "x' OR '1'='1", "2018-01-01T00:00:00Z", "[[O'Neil]]"),
            (3, "o'neil", "2018-01-01T00:00:00Z", "[[O'Neil]]"),
        ],
    )
    degrees = deg.page_degrees(current_articles(raw))
    assert [r.page_id for r in rp.find_title(degrees, "O'Neil").collect()] == [1]
    assert [r.page_id for r in rp.find_title(degrees, "x' OR '1'='1").collect()] == [2]
    assert rp.find_title(degrees, "o'neil").count() == 0
