"""Stream loads over small page files written by the test (made-up pages)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row

from linkgraph.plans.store import Store
from linkgraph.schemas import PAGE_ROW
from linkgraph.streaming import counts as scounts


def _row(pid, title, ts, text, rid, redirect=None, loaded="2019-06-22 00:00:00"):
    return Row(
        id=pid,
        ns=0,
        title=title,
        redirect=None if redirect is None else Row(_title=redirect),
        revision=[Row(id=rid, timestamp=ts, text=Row(_VALUE=text, _deleted=None))],
        _corrupt_record=None,
        shard="s",
        loaded_at=dt.datetime.fromisoformat(loaded),
    )


FILES = [
    [_row(1, "A", "2019-01-01T00:00:00Z", "[[B]] [[C]]", 10), _row(2, "B", "2019-01-01T00:00:00Z", "[[A]]", 20)],
    # A newer version of page 1 turns it into a redirect; page 3 is new.
    [_row(1, "A", "2019-05-01T00:00:00Z", "#REDIRECT [[B]]", 11, redirect="B", loaded="2019-07-22 00:00:00"),
     _row(3, "C", "2019-02-01T00:00:00Z", "[[B]] [[B|again]]", 30)],
    # The first file arrives again: older versions change nothing.
    [_row(1, "A", "2019-01-01T00:00:00Z", "[[B]] [[C]]", 10), _row(2, "B", "2019-01-01T00:00:00Z", "[[A]]", 20)],
]
EXPECTED_COUNTS = {"A": 1, "B": 1}


def _deliver(spark, folder, i, rows):
    spark.createDataFrame(rows, PAGE_ROW).coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch={i}")


def test_stateful_counts_retract_superseded_links(spark, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    store = Store(spark, f"{scratch_dir}/store")
    for i, rows in enumerate(FILES):
        _deliver(spark, incoming, i, rows)
        counts, quarantine = scounts.run_link_count_stream(spark, incoming, store, f"{scratch_dir}/ckpt")
        counts.awaitTermination()
        quarantine.awaitTermination()
    got = {r.link: r.in_degree for r in store.read("link_counts").collect()}
    assert got == EXPECTED_COUNTS


def test_change_log_stream_keeps_newest_versions(spark, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    store = Store(spark, f"{scratch_dir}/store")
    for i, rows in enumerate(FILES):
        _deliver(spark, incoming, i, rows)
        changes, quarantine = scounts.run_page_change_stream(spark, incoming, store, f"{scratch_dir}/ckpt")
        changes.awaitTermination()
        quarantine.awaitTermination()
    articles = {r.page_id: r.links for r in scounts.current_articles_from_changes(store).collect()}
    assert articles == {2: ["A"], 3: ["B"]}


def test_small_files_share_a_micro_batch(spark, scratch_dir):
    incoming = f"{scratch_dir}/incoming"
    store = Store(spark, f"{scratch_dir}/store")
    for i, rows in enumerate(FILES):
        _deliver(spark, incoming, i, rows)
    counts, quarantine = scounts.run_link_count_stream(spark, incoming, store, f"{scratch_dir}/ckpt", bytes_per_batch=1 << 20)
    counts.awaitTermination()
    quarantine.awaitTermination()
    assert {r.link: r.in_degree for r in store.read("link_counts").collect()} == EXPECTED_COUNTS
    assert store.current_path("link_counts").endswith("v=1")


def test_count_stream_stores_only_page_changes(spark, scratch_dir):
    """A batch adds the pages it changed, with the links they had before; replaying it changes nothing."""
    store = Store(spark, f"{scratch_dir}/store")
    batches = [spark.createDataFrame(rows, PAGE_ROW) for rows in FILES]
    for batch_id in (0, 1, 1, 2):
        scounts.update_counts(batches[batch_id], batch_id, store)
    changes = store.read_batches("page_changes").collect()
    assert sorted((r.page_id, r.revision_id, r.replaced) for r in changes if r.page_id != 1) == [(2, 20, None), (3, 30, None)]
    assert sorted((r.revision_id, r.article, r.replaced or []) for r in changes if r.page_id == 1) == [(10, True, []), (11, False, ["B", "C"])]
    assert {r.link: r.in_degree for r in store.read("link_counts").collect()} == EXPECTED_COUNTS
