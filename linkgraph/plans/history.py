"""Loading a history dump: flat revisions and the link-lifetime table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.operators import history as hist
from linkgraph.plans.store import Store


def ingest_history_dump(history: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Store the flat revision table and the link-lifetime table.

    Returns (stored revisions, stored report of unparseable timestamps per shard).
    Lifetimes are computed from the stored revisions, so the history is
    parsed and its text scanned once.
    """
    revisions = store.write("revisions", hist.flat_revisions(history))
    lifetime_input = revisions.where(F.col("time_stamp").isNotNull() & ~F.col("deleted")).select(
        "page_id", "revision_id", "time_stamp", "links"
    )
    store_link_lifetimes(lifetime_input, store)
    return revisions, store.write("unparseable_timestamps", hist.unparseable_timestamps(history))


def store_link_lifetimes(revisions: DataFrame, store: Store) -> DataFrame:
    """Replace the link-lifetime table, one row per (article_id, link_name)."""
    return store.write("link_lifetimes", hist.link_lifetimes(revisions))
