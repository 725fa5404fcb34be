"""Exact near-duplicate search among embedding vectors of one label by subspace pigeonholes.

Unit vectors with cosine c lie at squared distance 2 - 2c.  After a fixed
rotation the coordinates are split into blocks; the squared distance is the
sum over blocks, so a close pair stays within its proportional share in at
least one block.  Each block is range-joined on a grid over its first
coordinate, pairs within the block's share are verified in double precision,
and a pair is counted in the first block that finds it.  Large grid cells are
cut into tiles, and only counts and spanning links leave a tile, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.components import connected_components
from linkgraph.llm.tables import written

PAIRS_AT_ONCE = 1 << 16


def rotation(size: int) -> np.ndarray:
    """A fixed orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _blocks(size: int, blocks: int) -> list[slice]:
    cuts = np.linspace(0, size, min(blocks, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


def _shares(parts: list[slice], size: int, cosine: float) -> np.ndarray:
    """Each block's part of the allowed squared distance, with room for rounding."""
    return np.array([(2 - 2 * cosine) * (p.stop - p.start) / size + 1e-9 for p in parts])


def _tile_links(frame: pd.DataFrame, cosine: float, blocks: int) -> pd.DataFrame:
    """Linked copies of every vector of a tile that has links, and the smallest id it is joined to here."""
    ids, copies = frame["vec_id"].to_numpy(), frame["copies"].to_numpy()
    unit, own, home = _unit(frame["embedding"]), frame["own"].to_numpy(), frame["home"].to_numpy()
    parts = _blocks(unit.shape[1], blocks)
    shares, turned, block = _shares(parts, unit.shape[1], cosine), unit @ rotation(unit.shape[1]), int(frame["block"].iloc[0])
    left, right = np.flatnonzero(own), np.flatnonzero(~own)
    near = turned[:, parts[block]]
    square = (near * near).sum(axis=1)
    number, least = np.zeros(len(ids), np.int64), np.arange(len(ids))
    order = np.argsort(ids, kind="stable")
    ids, copies = ids[order], copies[order]
    rank = np.searchsorted(ids, frame["vec_id"].to_numpy())
    links: list[tuple[np.ndarray, np.ndarray]] = []
    strip = max(1, PAIRS_AT_ONCE * 16 // max(1, len(right)))
    for start in range(0, len(left), strip):
        some = left[start : start + strip]
        distance = square[some][:, None] + square[right] - 2 * near[some] @ near[right].T
        a, b = np.nonzero(distance <= shares[block] + 1e-9)
        a, b = some[a], right[b]
        once = ~home[b] | (rank[a] < rank[b])
        a, b = a[once], b[once]
        for k in range(0, len(a), PAIRS_AT_ONCE):
            x, y = a[k : k + PAIRS_AT_ONCE], b[k : k + PAIRS_AT_ONCE]
            gap = (turned[x] - turned[y]) ** 2
            inside = np.stack([gap[:, p].sum(axis=1) for p in parts], axis=1) <= shares
            linked = (inside.argmax(axis=1) == block) & inside[:, block] & ((unit[x] * unit[y]).sum(axis=1) >= cosine)
            x, y = rank[x[linked]], rank[y[linked]]
            number += np.bincount(x, copies[y], len(ids)).astype(np.int64)
            number += np.bincount(y, copies[x], len(ids)).astype(np.int64)
            links.append((x, y))
    before = None
    while before is None or not np.array_equal(before, least):
        before = least.copy()
        for x, y in links:
            low = np.minimum(least[x], least[y])
            np.minimum.at(least, x, low)
            np.minimum.at(least, y, low)
        least = least[least]
    some = np.flatnonzero(number)
    return pd.DataFrame({"id": ids[some], "n": number[some], "joined": ids[least[some]]})


def similar_vectors(vectors: DataFrame, cosine: float = 0.93, blocks: int = 4, tile: int = 2048) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine reaches ``cosine``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable) and ``kept`` (first of its component).  Vectors that
    are null, zero or hold a null or non-finite number, and those without a
    label, link with nothing.  Equal vectors are compared once for all of them.
    """
    good = F.expr("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    usable = vectors.filter(good).select("vec_id", "label", "embedding")
    groups = written(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))

    def cells(frames):
        for frame in frames:
            out = []
            for size, same in frame.groupby(frame["embedding"].map(len)):
                parts = _blocks(size, blocks)
                turned = _unit(same["embedding"]) @ rotation(size)
                for block, (part, share) in enumerate(zip(parts, _shares(parts, size, cosine))):
                    cell = np.floor(turned[:, part.start] / (np.sqrt(share) * 1.000001)).astype(np.int64)
                    out.append(same.assign(size=size, block=block, cell=cell))
            if out:
                yield pd.concat(out)[["label", "size", "block", "cell", "vec_id", "copies", "embedding"]]

    kind = vectors.schema["label"].dataType.simpleString()
    inner = vectors.schema["embedding"].dataType.simpleString()
    placed = groups.withColumnRenamed("first", "vec_id").mapInPandas(
        cells, f"label {kind}, size int, block int, cell long, vec_id long, copies long, embedding {inner}"
    )
    key = ["label", "size", "block", "cell"]
    sizes = placed.groupBy(*key).count().withColumn("tiles", F.ceil(F.col("count") / tile).cast("int")).drop("count")
    mine = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    homes = placed.join(sizes, key)
    guests = placed.withColumn("cell", F.col("cell") + 1).join(sizes, key)
    columns = [*key, "vec_id", "copies", "embedding"]
    # A tile pairs the cell's own vectors of one share with those of another share and of the cell before.
    rows = (
        homes.select(*columns, F.lit(True).alias("own"), F.lit(True).alias("home"), mine.alias("i"), every.alias("j"))
        .unionByName(homes.select(*columns, F.lit(False).alias("own"), F.lit(True).alias("home"), every.alias("i"), mine.alias("j")))
        .unionByName(guests.select(*columns, F.lit(False).alias("own"), F.lit(False).alias("home"), every.alias("i"), mine.alias("j")))
    )
    found = written(rows.groupBy(*key, "i", "j").applyInPandas(lambda frame: _tile_links(frame, cosine, blocks), "id long, n long, joined long"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("joined").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = groups.join(counts, F.col("first") == F.col("id"), "left").drop("id").join(components, F.col("first") == F.col("id"), "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    linked = usable.join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    rest = vectors.filter(~F.coalesce(good, F.lit(False))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(rest).withColumn("kept", F.col("vec_id") == F.col("component_id"))
