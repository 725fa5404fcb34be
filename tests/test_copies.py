"""Which copy stays when a page or revision arrives more than once; all rows are made up for the test."""

import datetime as dt

import pandas as pd

from linkgraph.operators import harvest, pages
from linkgraph.schemas import PAGE_ROW
from linkgraph.streaming.counts import newest_version_operator

LOADED = dt.datetime(2019, 7, 2)


def page(shard, value, deleted=None):
    return (1, 0, "A", None, [(5, "2019-01-01T00:00:00Z", (value, deleted))], None, shard, LOADED)


def test_page_copy_with_text_stays(spark):
    """The later shard has an empty text element; an empty text value is still a text."""
    for value in ("[[B]]", ""):
        raw = spark.createDataFrame([page("s1", value), page("s2", None)], PAGE_ROW)
        assert [r.shard for r in pages.current_pages(raw).collect()] == ["s1"]
    raw = spark.createDataFrame([page("s1", "[[B]]"), page("s2", "")], PAGE_ROW)
    assert [r.shard for r in pages.current_pages(raw).collect()] == ["s2"]


def test_streamed_page_copy_with_text_stays():
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    state, columns = State(), ["time_us", "revision_id", "loaded_us", "has_text", "shard", "article", "links"]
    rows = [(1, 5, 1, False, "s2", True, []), (1, 5, 1, True, "s1", True, ["B"]), (1, 5, 1, False, "s3", True, [])]
    for row in rows:
        list(newest_version_operator()((1,), iter([pd.DataFrame([row], columns=columns)]), state))
    assert state.get[4] == "s1"


def test_shard_name_with_line_end(spark):
    hrefs = spark.createDataFrame([(1, 1, "lorawiki-20190601-pages-meta-current1.xml\nbz2")], "page_id long, ordinal int, href string")
    assert harvest.match_resources(hrefs).count() == 1
