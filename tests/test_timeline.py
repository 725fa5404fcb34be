"""Reports over history dumps against plain Python that looks at every page and date."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from linkgraph.operators import  timeline
from linkgraph.schemas import HISTORY_ROW

START = dt.datetime(2018, 12, 20)


@pytest.fixture(scope="module")
def edits():
    """Made up for the test: (page, title, revision, time, links) with times that repeat, midnights, and long pauses."""
    dice, rows = random.Random(3), []
    for revision in range(400):
        page = dice.choice([1, 1, 1, 2, 3, 4, 5])
        time = START + dt.timedelta(hours=12 * dice.choice([revision // 3, revision // 3, dice.randrange(400)]))
        links = [x for x in "ABCDE" if dice.random() < 0.5]
        rows.append((page, "ABCDD"[page - 1] if dice.random() < 0.9 else "E", revision, time, links))
    return rows


@pytest.fixture(scope="module")
def table(spark, edits):
    rows = [(p, 0, t, r, None, time.strftime("%Y-%m-%dT%H:%M:%SZ"), ("".join(f"[[{x}]]" for x in links), None), "s") for p, t, r, time, links in edits]
    noise = [(9, 1, "A", 900, None, "2018-01-01T00:00:00Z", ("[[A]]", None), "s"), (1, 0, "A", 901, None, None, ("[[A]]", None), "s"), (1, 0, "A", 902, None, "2018-12-25T00:00:00Z", (None, "deleted"), "s")]
    return spark.createDataFrame(rows + noise + rows[:50], HISTORY_ROW)


def by_page(edits):
    pages = defaultdict(list)
    for page, title, revision, time, links in sorted(edits, key=lambda e: (e[3], e[2])):
        pages[page].append((time, title, set(links)))
    return pages


def test_degrees_on_dates(spark, table, edits):
    texts = ["2018-12-19", "2018-12-22", "2018-12-22", "2019-01-10", "2019-01-11", "2019-03-01", "2030-01-01", "2019-02-30", "2019/01/01", None, "2019-01-10 "]
    dates = timeline.requested_dates(spark.createDataFrame([(x,) for x in texts], "end_date string"))
    want = []
    for day in [dt.datetime(2018, 12, 22), dt.datetime(2019, 1, 10), dt.datetime(2019, 1, 11), dt.datetime(2019, 3, 1), dt.datetime(2030, 1, 1)]:
        states = {page: [s for s in states if s[0] <= day][-1] for page, states in by_page(edits).items() if states[0][0] <= day}
        counts = Counter(link for _, _, links in states.values() for link in links)
        want += [(day, page, title, time, counts[title]) for page, (time, title, _) in states.items() if counts[title]]
    assert len(want) > 10 and sorted(map(tuple, timeline.degrees_as_of(table, dates).collect())) == sorted(want)
    assert timeline.degrees_as_of(table, dates.where("false")).count() == 0


def test_ages_by_month(table, edits):
    got = {r.month: r for r in timeline.freshness_over_time(table).collect()}
    pages = dict(by_page(edits))
    pages[1] = sorted([*pages[1], (dt.datetime(2018, 12, 25), "", set())], key=lambda s: s[0])
    month, last = dt.datetime(2018, 12, 1), max(time for states in pages.values() for time, *_ in states)
    while month <= last:
        end = (month + dt.timedelta(days=32)).replace(day=1)
        ages = [end - max(t for t, *_ in states if t < end) for states in pages.values() if states[0][0] < end]
        row = got.pop(month)
        assert (row.articles, row.edited) == (len(ages), sum(any(month <= t < end for t, *_ in s) for s in pages.values()))
        assert row.mean_age_days == pytest.approx(sum(a.total_seconds() for a in ages) / len(ages) / 86400)
        month = end
    assert not got and timeline.freshness_over_time(table.where("false")).count() == 0


def test_content_freshness(table, edits):
    pages = defaultdict(list)
    for page, title, revision, time, links in edits:
        pages[page].append((time, revision, title, "".join(links)))
    want = {}
    for page, revisions in pages.items():
        revisions.sort()
        texts = [r[3] for r in revisions]
        origin = texts.index(texts[-1])
        want[page] = (revisions[-1][2], revisions[-1][0], revisions[origin][0], len(texts) - origin - 1)
    got = {r.page_id: tuple(r)[1:] for r in timeline.content_freshness(table).collect()}
    assert got == want and any(idle for *_, idle in want.values())
    assert timeline.content_freshness(table.where("false")).count() == 0
