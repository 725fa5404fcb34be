"""Hourly search counts from micro-batches with repeats, late searches and replays."""

import random
from collections import Counter
from datetime import datetime, timedelta

from linkgraph.plans.store import Store
from linkgraph.streaming import trends
from linkgraph.streaming.searches import SEARCH_ROW


def test_batches_add_up(spark, scratch_dir):
    """Made up for the test: three weeks of searches, a tenth of them days late, a tenth delivered twice."""
    dice, store = random.Random(4), Store(spark, scratch_dir)
    rows = [(i, datetime(2019, 7, 1) + timedelta(minutes=67 * i), dice.choice(["Cat", "cat ", "c_a", "C  A", "", " ", None])) for i in range(450)]
    arrival = sorted([(i + dice.choice([0] * 9 + [200]), i) for i in range(450)] + [(i + dice.randrange(300), i) for i in range(0, 450, 10)])
    batches = [[rows[i] for _, i in arrival[k : k + 99]] for k in range(0, 495, 99)]
    for number, batch in enumerate(batches):
        table = spark.createDataFrame(batch, SEARCH_ROW)
        trends.update_trends(table, number, store)
        if number % 2:
            trends.update_trends(table, number, store)
    trends.update_trends(spark.createDataFrame([], SEARCH_ROW), 5, store)
    key = lambda q: " ".join((q or "").replace("_", " ").lower().split())
    want = Counter((at.replace(minute=0), key(q)) for _, at, q in rows if key(q))
    assert {(r.hour, r.title): r.searches for r in trends.search_trends(store).collect()} == want
    closed = spark.read.parquet(f"{scratch_dir}/closed_hours")
    assert closed.count() == closed.select("hour", "title").distinct().count() > 200
    late = spark.read.parquet(f"{scratch_dir}/late_searches")
    assert 10 < late.count() == late.select("search_id").distinct().count()
