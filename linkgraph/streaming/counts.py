"""The article table and incoming-link counts, kept current as page files arrive.

Every micro-batch adds a slice to the table ``page_changes``: the pages whose
newest version (same order as a batch load) came with this batch, with their
links and those of the version they replace.  Older, repeated or out-of-order
rows add nothing.  The article table is each page's latest change.

Link counts follow from a slice: -1 for every link of a replaced article
version, +1 for every link of the new one; a page that turned into a redirect
or left namespace 0 only retracts.  The sums are applied to the stored counts.

Slices and counts of a micro-batch are version ``batch id + 1`` of their table,
computed from the versions before it, so a replayed batch rewrites the same
versions and restarts neither lose nor double-count rows.

:func:`link_deltas` gives the same changes of counts as a stream of its own, for
other sinks.  It keeps page versions in Spark's state store and calls Python for
every page, which takes far longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from linkgraph.functions.wikitext import link_targets
from linkgraph.operators.pages import current_pages, flatten_rows, is_valid, keep_newest
from linkgraph.plans.store import Store
from linkgraph.streaming.pages import _quarantine, page_file_stream

STATE_SCHEMA = "time_us long, revision_id long, loaded_us long, has_text boolean, shard string, article boolean, links array<string>"
DELTA_SCHEMA = "link string, delta long"


def page_versions(rows: DataFrame) -> DataFrame:
    """Per-row version keys and link sets, computed in the JVM before the state operator."""
    flat = flatten_rows(rows.where(is_valid()))
    article = (F.col("ns") == 0) & ~F.col("is_redirect")
    return flat.select(
        "page_id",
        "page_title",
        F.unix_micros("time_stamp").alias("time_us"),
        "revision_id",
        F.unix_micros("loaded_at").alias("loaded_us"),
        "has_text",
        "shard",
        F.coalesce(article, F.lit(False)).alias("article"),
        F.when(article, link_targets(F.col("text"))).alias("links"),
    )


def newest_version_operator():
    """The state function: keep each page's newest version, emit link deltas on change.

    Built as a closure with no module-level helpers, so it is shipped to
    executors by value.
    """

    def present(value) -> bool:
        return value is not None and not (isinstance(value, float) and pd.isna(value))

    def version_key(time_us, revision_id, loaded_us, has_text, shard) -> tuple:
        # Newest first: time, revision id, load time (nulls oldest), text present, shard.
        return (
            present(time_us),
            int(time_us) if present(time_us) else 0,
            present(revision_id),
            int(revision_id) if present(revision_id) else 0,
            present(loaded_us),
            int(loaded_us) if present(loaded_us) else 0,
            bool(has_text),
            present(shard),
            shard if present(shard) else "",
        )

    def operator(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = tuple(state.get) if state.exists else None
        best = current
        best_key = version_key(*current[:5]) if current is not None else None
        for batch in batches:
            for row in batch.itertuples(index=False):
                candidate = (row.time_us, row.revision_id, row.loaded_us, row.has_text, row.shard, row.article, row.links)
                cand_key = version_key(*candidate[:5])
                if best_key is None or cand_key > best_key:
                    best, best_key = candidate, cand_key
        links, deltas = [], []
        if best is not None and best is not current:
            if current is not None and current[5] and current[6] is not None:
                links.extend(current[6])
                deltas.extend([-1] * len(current[6]))
            new_links = list(best[6]) if best[5] and best[6] is not None else []
            links.extend(new_links)
            deltas.extend([1] * len(new_links))
            state.update(
                (
                    int(best[0]) if present(best[0]) else None,
                    int(best[1]) if present(best[1]) else None,
                    int(best[2]) if present(best[2]) else None,
                    bool(best[3]),
                    best[4] if present(best[4]) else None,
                    bool(best[5]),
                    list(best[6]) if best[6] is not None else None,
                )
            )
        yield pd.DataFrame({"link": pd.Series(links, dtype=object), "delta": pd.Series(deltas, dtype="int64")})

    return operator


def link_deltas(rows: DataFrame) -> DataFrame:
    """Streaming (link, delta) rows from a stream of page rows."""
    return (
        page_versions(rows)
        .groupBy("page_id")
        .applyInPandasWithState(
            newest_version_operator(), DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
        )
    )


def store_changes(batch: DataFrame, batch_id: int, store: Store) -> DataFrame:
    """Store the pages whose newest version came with this micro-batch; ``replaced`` holds the links they had before."""
    version = F.struct("time_stamp", "revision_id", "loaded_at", "has_text", "shard")
    article = F.coalesce((F.col("ns") == 0) & ~F.col("is_redirect"), F.lit(False))
    newest = current_pages(batch, with_links=True).select("page_id", "page_title", article.alias("article"), "links", version.alias("version"))
    if store.exists_at("page_changes", batch_id):
        earlier = store.read_batches("page_changes", at_most=batch_id).select("page_id", F.struct(version.alias("version"), "links").alias("change"))
        stored = earlier.groupBy("page_id").agg(F.max("change").alias("stored"))
        newest = newest.join(stored, "page_id", "left").where("stored IS NULL OR version > stored.version").withColumn("replaced", F.col("stored.links"))
    else:
        newest = newest.withColumn("replaced", F.lit(None).cast("array<string>"))
    return store.write_at("page_changes", newest.select("page_id", "page_title", "article", "links", "replaced", "version.*"), batch_id + 1)


def apply_deltas(deltas: DataFrame, batch_id: int, store: Store) -> None:
    """Sum a micro-batch's deltas per link and write the next count version."""
    summed = deltas.groupBy("link").agg(F.sum("delta").alias("delta"))
    if store.exists_at("link_counts", batch_id):
        counts = store.read("link_counts", at_most=batch_id)
        updated = counts.join(summed, "link", "full_outer").select(
            "link", (F.coalesce(F.col("in_degree"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0))).alias("in_degree")
        )
    else:
        updated = summed.select("link", F.col("delta").alias("in_degree"))
    store.write_at("link_counts", updated.where(F.col("in_degree") > 0), batch_id + 1)


def update_counts(batch: DataFrame, batch_id: int, store: Store) -> None:
    """Store a micro-batch's page changes and the link counts that follow from them."""
    changes = store_changes(batch, batch_id, store)
    added = changes.select(F.explode("links").alias("link"), F.lit(1).cast("bigint").alias("delta"))
    retracted = changes.select(F.explode("replaced").alias("link"), F.lit(-1).cast("bigint").alias("delta"))
    apply_deltas(added.unionByName(retracted), batch_id, store)


def run_link_count_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
):
    """Start maintaining link counts from page files arriving in ``source``.

    Bad rows go to the quarantine table by a second query on the same files.
    """
    rows = page_file_stream(spark, source, files_per_batch, bytes_per_batch)
    counts = rows.writeStream.foreachBatch(
        lambda df, batch_id: update_counts(df, batch_id, store)
    ).option("checkpointLocation", f"{checkpoint}/counts")
    quarantine = rows.writeStream.foreachBatch(
        lambda df, batch_id: _quarantine(df, store, batch_id + 1)
    ).option("checkpointLocation", f"{checkpoint}/quarantine")
    if available_now:
        counts, quarantine = counts.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    else:
        counts = counts.trigger(processingTime="10 seconds")
        quarantine = quarantine.trigger(processingTime="10 seconds")
    return counts.start(), quarantine.start()


def current_articles_from_changes(store: Store) -> DataFrame:
    """The article link table: each page's latest change, if that version is an article."""
    return keep_newest(store.read_batches("page_changes")).where("article").select(
        "page_id",
        "page_title",
        "revision_id",
        "time_stamp",
        "links",
        F.size("links").cast("bigint").alias("out_degree"),
    )


def run_page_change_stream(
    spark: SparkSession,
    source: str,
    store: Store,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    bytes_per_batch: int | None = None,
):
    """Keep the article table current as a log of page changes."""
    rows = page_file_stream(spark, source, files_per_batch, bytes_per_batch)
    changes = rows.writeStream.foreachBatch(
        lambda df, batch_id: store_changes(df, batch_id, store)
    ).option("checkpointLocation", f"{checkpoint}/changes")
    quarantine = rows.writeStream.foreachBatch(
        lambda df, batch_id: _quarantine(df, store, batch_id + 1)
    ).option("checkpointLocation", f"{checkpoint}/quarantine")
    if available_now:
        changes, quarantine = changes.trigger(availableNow=True), quarantine.trigger(availableNow=True)
    else:
        changes = changes.trigger(processingTime="10 seconds")
        quarantine = quarantine.trigger(processingTime="10 seconds")
    return changes.start(), quarantine.start()
