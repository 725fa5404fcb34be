"""Joins on keys that hold a large share of all rows."""

from linkgraph.operators.hotkeys import hot_keys, join_lookup


def test_hot_key_is_spread_and_nothing_is_lost(spark):
    # Made-up searches: half ask for one title, some for none.
    rows = [(i, "hot" if i % 2 else None if i % 10 == 0 else f"t{i}") for i in range(4000)]
    searches = spark.createDataFrame(rows, "search_id long, query string")
    lookup = spark.createDataFrame([("hot", 1), ("t2", 2), ("t4", 3), ("unasked", 4)], "query string, page_id long")
    hot = hot_keys(searches, ["query"])
    assert {r.query for r in hot.collect()} == {"hot", None}
    pages = {"hot": 1, "t2": 2, "t4": 3}
    got = join_lookup(searches, lookup, ["query"], hot, "search_id", "left")
    assert sorted((r.search_id, r.page_id) for r in got.collect()) == [(i, pages.get(q)) for i, q in rows]
    inner = join_lookup(searches, lookup, ["query"], hot, "search_id")
    assert inner.count() == 2002
