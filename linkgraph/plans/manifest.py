"""Writing a shard manifest: one URL per line, sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgraph.operators import harvest as hv


def write_manifest(listings: DataFrame, path: str) -> DataFrame:
    """Harvest the listings and write their shard URLs as sorted text lines.

    The sort is a range-partitioned global sort, so part files concatenated
    in name order are in URL order.  Returns the (name, url, destination) rows.
    """
    manifest = hv.harvest_dump_manifest(listings)
    manifest.select("url").orderBy("url").write.mode("overwrite").text(path)
    return manifest
