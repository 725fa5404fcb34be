"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Two sets of similar size that reach the threshold differ in few shingles.  All
shingles are hashed into segments, whose number depends on the size band of
the sets; one differing shingle spoils one segment at most, so similar sets
agree on all but a few segments.  It is enough to index one segment more than
may be spoilt.  Each document spends this allowance on its cheapest segments:
those whose shingles are rarest in a sample of the corpus, so that passages
shared by many documents are hardly indexed.  Very small sets, which differ in
one shingle at most, are a single segment indexed with its one-deletion
neighbourhood instead.  Candidates that meet in the index are verified exactly.

Equal sets are one class from the start.  Within an index entry documents are
compared with one central member first, and further only as far as they are
not connected yet, so groups of copies do not turn into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.components import connected_components
from linkgraph.llm.tables import most_frequent, written

SHINGLE_WORDS = 5
SMALL_SET = 6
PIVOT_ROUNDS = 2
OUTLINE = 128
LONGEST_OUTLINE = 4096
SEGMENTS = 4
PAIRS_AT_ONCE = 1 << 16
SHINGLES_AT_ONCE = 1 << 20
USUAL_SET = 1024
_MANY = np.uint64(1 << 63)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of lower-cased texts (A-Z only), sorted by text and hash, and the text of each.

    A text of one to four words is a single shingle; one without words has none.
    """
    data = ta.LOWER[data]
    starts, ends, text = ta.word_spans(data, offsets)
    word = ta.span_hashes(ta.prefix_sums(data), starts, ends)
    bounds = np.searchsorted(text, np.arange(len(offsets)))
    number = np.diff(bounds)
    shingle = np.zeros(len(word), np.uint64)
    padded = np.concatenate([word, np.zeros(SHINGLE_WORDS, np.uint64)])
    left = bounds[text + 1] - np.arange(len(word))
    for k in range(SHINGLE_WORDS):
        shingle = shingle * ta.StringTable.BASE + np.where(left > k, padded[k : k + len(word)], np.uint64(k))
    keep = (left >= SHINGLE_WORDS) | ((left == number[text]) & (number[text] < SHINGLE_WORDS))
    shingle, text = ta.mix(shingle[keep]), text[keep]
    order = ta.order_by(shingle, text)
    shingle, text = shingle[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    return shingle[new], text[new]


def _sums_by(key_starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, key_starts) if len(key_starts) else np.zeros(0, np.uint64)


def _segments(shingle: np.ndarray, text: np.ndarray, size: np.ndarray, band: np.ndarray, cost: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries and their texts: per text the cheapest segments of its band, one more than can be spoilt."""
    top = SMALL_SET * 2.0 ** (band + 1)
    # With several segments per shingle most hold one or none, which leaves the widest choice of cheap ones.
    segments = (SEGMENTS * top).astype(np.uint64)[text]
    part = ta.mix(shingle + np.uint64(1)) % segments
    order = ta.order_by(part, text)
    part, owner = part[order], text[order]
    first = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
    entry = ta.mix(_sums_by(first, ta.mix(shingle[order] ^ np.uint64(0x5851F42D4C957F2D))) + part[first] * ta.StringTable.BASE + band[owner[first]].astype(np.uint64))
    price = np.minimum.reduceat(cost[order], first) if len(first) else cost[:0]
    owner = owner[first]
    # Sets of size s and s * 100 / percent at most differ in this many shingles.
    spoilt = np.floor(size * (100 / percent + 1) * (100 - percent) / (100 + percent) + 1e-9).astype(np.int64)
    order = ta.order_by(entry, price, owner)
    entry, owner = entry[order], owner[order]
    held = np.bincount(owner, minlength=len(size))
    place = np.arange(len(owner)) - (np.cumsum(held) - held)[owner]
    chosen = place <= spoilt[owner]
    # Texts with too few segments for the guarantee meet in an entry of their band.
    loose = np.flatnonzero((held > 0) & (held <= spoilt))
    return np.concatenate([entry[chosen], ta.mix(_MANY + band[loose].astype(np.uint64))]), np.concatenate([owner[chosen], loose])


def index_entries(shingle: np.ndarray, text: np.ndarray, texts: int, frequent: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All index entries of a slice of texts; texts that are similar enough have one in common."""
    size = np.bincount(text, minlength=texts)
    cost = np.zeros(len(shingle), np.int64)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingle), len(frequent) - 1)
        cost = np.where(frequent[at] == shingle, counts[at], 0)
    small = np.flatnonzero((size > 0) & (size <= SMALL_SET))
    inside = np.flatnonzero((size <= SMALL_SET)[text])
    spread = ta.mix(shingle[inside] ^ np.uint64(0x2545F4914F6CDD1D))
    whole = np.zeros(texts, np.uint64)
    np.add.at(whole, text[inside], spread)
    entries = [ta.mix(whole[small]), ta.mix(whole[text[inside]] - spread)]
    owners = [small, text[inside]]
    band = np.floor(np.log2(np.maximum(size, SMALL_SET) / SMALL_SET)).astype(np.int64)
    near = size * 100 >= percent * SMALL_SET * 2.0 ** (band + 1)
    for chosen, used in ((size >= SMALL_SET, band), ((size >= SMALL_SET) & near, band + 1)):
        rows = chosen[text]
        found, owner = _segments(shingle[rows], text[rows], np.where(chosen, size, 0), used, cost[rows], percent)
        entries.append(found)
        owners.append(owner)
    return np.concatenate(entries), np.concatenate(owners)


def _frequent_shingles(docs: DataFrame, sample: int, most: int = 200_000) -> tuple[np.ndarray, np.ndarray]:
    """The shingles most common in about ``sample`` documents, sorted, with their counts; they only steer costs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            shingle, _ = shingle_sets(*ta.text_bytes(batch.column("text")))
            value, number = np.unique(shingle, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(value.view(np.int64)), pa.array(number)], ["shingle", "n"])

    share = max(1, docs.count() // sample)
    some = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    table = some.mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 2")
    rows = most_frequent(written(table), "n", most).toPandas().sort_values("shingle", key=lambda c: c.to_numpy().view(np.uint64))
    return rows["shingle"].to_numpy(np.int64).view(np.uint64), np.minimum(rows["n"].to_numpy(np.int64), 0xFFFF)


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit fingerprint of the shingle set (``left``, ``right``) and ``details``.

    ``details`` is an outline of the set: the shingles per hash bucket, up to
    255.  Outlines differ by no more than the sets do, which rules out most
    false candidates.  They grow with the set, since few buckets tell little
    about long texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            shingle, text = shingle_sets(*ta.text_bytes(batch.column("text")))
            prints = np.zeros((2, batch.num_rows), np.uint64)
            first = np.flatnonzero(np.diff(text, prepend=-1))
            for k, salt in enumerate((0x9E6C63D0876A9A47, 0x3C6EF372FE94F82B)):
                prints[k, text[first]] = _sums_by(first, ta.mix(shingle ^ np.uint64(salt)))
            size = np.bincount(text, minlength=batch.num_rows)
            grown = np.clip(2 ** np.ceil(np.log2(np.maximum(size, 1) / 4)), OUTLINE, LONGEST_OUTLINE).astype(np.int64)
            columns = [pa.array(size), *[pa.array(p.view(np.int64)) for p in prints], _outlines(shingle, text, grown)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "left", "right", "details"])

    schema = "doc_id long, n_shingles long, left long, right long, details binary"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _outlines(shingle: np.ndarray, text: np.ndarray, width: np.ndarray) -> pa.Array:
    """Shingles per hash bucket, up to 255, for texts with ``width`` buckets each, a power of two."""
    ends = np.concatenate([[0], np.cumsum(width)])
    bucket = ends[text] + (shingle & (width - 1).astype(np.uint64)[text]).astype(np.int64)
    counts = np.minimum(np.bincount(bucket, minlength=ends[-1]), 255).astype(np.uint8)
    return pa.BinaryArray.from_buffers(pa.binary(), len(width), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(counts)])


def least_differences(left: pa.Array, right: pa.Array) -> np.ndarray:
    """By how many shingles the sets of each pair of outlines differ at least; a longer outline is folded to the shorter."""
    widths = np.stack([pc.binary_length(column).to_numpy(zero_copy_only=False) for column in (left, right)])
    gaps = np.zeros(len(left), np.int64)
    for pair in np.unique(widths, axis=1).T:
        alike = np.flatnonzero((widths == pair[:, None]).all(axis=0))
        for rows in np.array_split(alike, len(alike) // 1024 + 1):
            folded = [
                np.frombuffer(b"".join(column.take(pa.array(rows)).to_pylist()), np.uint8).reshape(len(rows), -1, pair.min()).sum(axis=1, dtype=np.int32)
                for column in (left, right)
            ]
            gaps[rows] = np.abs(folded[0] - folded[1]).sum(axis=1)
    return gaps


def _possible(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and detailed outlines allow the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gap = least_differences(batch.column("details_a"), batch.column("details_b"))
            total = batch.column("total").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(gap * (100 + percent) <= total * (100 - percent)))

    a = sizes.select(F.col("doc_id").alias("a"), F.col("details").alias("details_a"), F.col("n_shingles").alias("n_a"))
    b = sizes.select(F.col("doc_id").alias("b"), F.col("details").alias("details_b"), F.col("n_shingles").alias("n_b"))
    rows = pairs.join(a, "a").join(b, "b").filter(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
    return rows.select("a", "b", "details_a", "details_b", (F.col("n_a") + F.col("n_b")).alias("total")).mapInArrow(run, "a long, b long")


def _possible_pairs(frame: pd.DataFrame, group: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of ``frame`` that share a tile, are of different groups and have sizes and outlines that allow the threshold.

    Yields slices of pairs as two arrays of row numbers, and the places (counted
    through the lists of tiles of all rows) where these pairs meet.  ``group``
    may change between slices.
    """
    size, rows_at = frame["n_shingles"].to_numpy(), np.repeat(np.arange(len(frame)), [len(tiles) for tiles in frame["tiles"]])
    tile, part, inner = (np.concatenate(list(frame[column])) for column in ("tiles", "parts", "inner"))
    order = np.lexsort((group[rows_at], tile))
    tile, part, inner, at = tile[order], part[order], inner[order].astype(bool), rows_at[order]
    # Partners of a place are those of its tile behind its own group.
    cuts = np.flatnonzero(np.concatenate([[True], (np.diff(tile) != 0) | (np.diff(group[at]) != 0), [True]]))
    begin = np.repeat(cuts[1:], np.diff(cuts))
    partners = np.searchsorted(tile, tile, "right") - begin
    before = np.cumsum(partners) - partners

    details = frame["details"].to_numpy()
    width = np.array([len(outline) for outline in details])
    folded = {}
    for narrow in np.unique(width):
        table = np.zeros((len(frame), narrow), np.int16)
        place = np.zeros(len(frame), np.int64)
        wide = np.flatnonzero(width >= narrow)
        place[wide] = np.arange(len(wide))
        for k, row in enumerate(wide):
            table[k] = np.frombuffer(details[row], np.uint8).reshape(-1, narrow).sum(axis=0)
        folded[narrow] = table[: len(wide)].copy(), place

    def near(a: np.ndarray, b: np.ndarray, narrow: int) -> np.ndarray:
        table, place = folded[narrow]
        step = PAIRS_AT_ONCE * OUTLINE // narrow
        gaps = [np.abs(table[place[a[k : k + step]]] - table[place[b[k : k + step]]]).sum(axis=1, dtype=np.int64) for k in range(0, len(a), step)]
        return np.concatenate([*gaps, np.zeros(0, np.int64)]) * (100 + percent) <= (size[a] + size[b]) * (100 - percent)

    for places in np.split(np.arange(len(tile)), np.flatnonzero(np.diff(before // PAIRS_AT_ONCE)) + 1):
        x, y = np.repeat(places, partners[places]), ta.ragged(begin[places], partners[places])
        low, high = np.minimum(at[x], at[y]), np.maximum(at[x], at[y])
        fit = (inner[x] | (part[x] != part[y])) & (group[low] != group[high])
        fit &= np.minimum(size[low], size[high]) * 100 >= np.maximum(size[low], size[high]) * percent
        x, y = x[fit], y[fit]
        pairs, met = np.unique(low[fit] * len(frame) + high[fit], return_inverse=True)
        a, b = np.divmod(pairs, len(frame))
        possible = np.ones(len(pairs), bool)
        narrowest = np.minimum(width[a], width[b])
        for narrow in np.unique(np.append(narrowest, width.min())) if len(pairs) else ():
            # All pairs are compared by the shortest outlines first.
            some = np.flatnonzero(possible & ((narrowest == narrow) | (narrow == width.min())))
            possible[some] = near(a[some], b[some], narrow)
        yield a[possible], b[possible], order[np.concatenate([x[possible[met]], y[possible[met]]])]


def possible_members(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The rows of ``frame`` with the tiles in which some document of another component may reach the threshold."""
    keep = np.zeros(sum(len(tiles) for tiles in frame["tiles"]), bool)
    for _, _, places in _possible_pairs(frame, frame["component"].to_numpy(), percent):
        keep[places] = True
    ends = np.cumsum([len(tiles) for tiles in frame["tiles"]])[:-1]
    kept = np.split(keep, ends)
    lists = {column: [values[stay] for values, stay in zip(frame[column], kept)] for column in ("tiles", "parts", "inner")}
    return frame.assign(**lists)[[stay.any() for stay in kept]]


def joining_links(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join two components within the tiles of ``frame``, verified on the shingle sets.

    Each row is a document with its set and the tiles it stands in.  A pair is
    verified only while its documents are not connected, so there are fewer
    links than documents.
    """
    doc, size, shingles = (frame[column].to_numpy() for column in ("doc", "n_shingles", "shingles"))
    group = np.unique(frame["component"].to_numpy(), return_inverse=True)[1]
    found = []
    for a, b, _ in _possible_pairs(frame, group, percent):
        for one, others in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
            own = np.sort(shingles[one])
            for some in np.split(others, np.flatnonzero(np.diff(np.cumsum(size[others]) // SHINGLES_AT_ONCE)) + 1):
                some = some[group[some] != group[one]]
                if not len(some):
                    continue
                theirs = np.concatenate(shingles[some])
                same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
                common = np.add.reduceat(same, np.cumsum(size[some]) - size[some], dtype=np.int64)
                linked = some[100 * common >= percent * (size[one] + size[some] - common)]
                joined, first = np.unique(group[linked], return_index=True)
                found += [(doc[one], doc[other]) for other in linked[first]]
                group[np.isin(group, joined)] = group[one]
    return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def _links_in_entries(members: DataFrame, sizes: DataFrame, docs: DataFrame, percent: int, tile: int) -> DataFrame:
    """Links (a, b) that connect all similar documents which share an index entry and are not connected yet.

    Entries are cut into tiles of about ``tile`` members, fewer if their sets
    are large, which are compared inside tasks.  Entries with the same smallest
    member mostly hold the same documents and share a frame, up to a few tiles,
    so that a document is sent once for all of them.  Outlines are compared
    first; only documents that still have a possible partner bring their sets.
    """
    load = F.sum(F.greatest(F.lit(1.0), F.col("n_shingles") / USUAL_SET))
    entries = members.groupBy("entry").agg(load.alias("load"), F.min("doc").alias("low")).withColumn("tiles", F.ceil(F.col("load") / tile).cast("int"))
    load_of_low = F.sum(F.col("load") * F.col("tiles")).over(Window.partitionBy("low"))
    entries = written(entries.withColumn("family", F.xxhash64("low", F.pmod("entry", F.ceil(load_of_low / (4 * tile))))))
    frames = int((entries.agg(F.sum(F.col("load") * F.col("tiles"))).first()[0] or 0) // (2 * tile)) + 1
    part = F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int").alias("part")
    placed = members.join(entries, "entry").select("entry", "family", "doc", "component", part, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
    cell, family = (F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")) for key in ("entry", "family"))
    places = F.collect_list(F.struct(cell.alias("tile"), "part", (F.col("part") == F.col("other")).alias("inner")))
    rows = placed.groupBy(F.pmod(family, F.lit(frames)).alias("frame"), "doc", "component").agg(places.alias("places"))
    known = sizes.filter("n_shingles > 0").select(F.col("doc_id").alias("doc"), "n_shingles", "details").dropDuplicates(["doc"])
    columns = ["frame", "doc", "component", F.col("places.tile").alias("tiles"), F.col("places.part").alias("parts"), "places.inner", "n_shingles", "details"]
    rows = rows.join(known, "doc").select(*columns)
    possible = written(rows.groupBy("frame").applyInPandas(lambda frame: possible_members(frame, percent), rows.schema))
    sets = _sets_of(docs, possible.select(F.col("doc").alias("doc_id")).distinct()).withColumnRenamed("doc_id", "doc").filter(F.size("shingles") > 0)
    rows = possible.drop("n_shingles").join(sets.withColumn("n_shingles", F.size("shingles").cast("long")), "doc")
    return rows.groupBy("frame").applyInPandas(lambda frame: joining_links(frame, percent), "a long, b long")


def _index(docs: DataFrame, frequent: np.ndarray, counts: np.ndarray, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            shingle, text = shingle_sets(*ta.text_bytes(batch.column("text")))
            entry, owner = index_entries(shingle, text, batch.num_rows, frequent, counts, percent)
            ids = batch.column("doc_id").take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([pa.array(entry.view(np.int64)), ids], ["entry", "doc_id"])

    return docs.select("doc_id", "text").mapInArrow(run, "entry long, doc_id long")


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            shingle, text = shingle_sets(*ta.text_bytes(batch.column("text")))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(shingle.view(np.int64)))], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The shingle sets of the documents that ``ids`` names, once each."""
    return written(_sets(docs.select("doc_id", "text").join(written(ids), "doc_id")).dropDuplicates(["doc_id"]))


def _verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets really reach the threshold; only texts of these pairs are read into sets."""
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    rows = pairs.join(right, "b").join(left, "a").select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return rows.filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def _unconnected(members: DataFrame) -> DataFrame:
    """Members of the index entries that still hold more than one component; of entries with the same members, one."""
    same = [F.bit_xor(F.xxhash64("doc", F.lit(k))).alias(f"same_{k}") for k in range(2)]
    entries = members.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), *same)
    return members.join(entries.filter("low != high").groupBy("n", "same_0", "same_1").agg(F.min("entry").alias("entry")).select("entry"), "entry")


def similar_documents(docs: DataFrame, percent: int = 75, sample: int = 20_000, tile: int = 2048) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links.  Null texts and texts without words have no
    shingles and link with nothing.  ``sample`` bounds the documents whose
    shingles are counted to steer index costs, ``tile`` the documents compared
    at once; results do not depend on them.
    Rows that share a ``doc_id`` come back as often as they are given.
    """
    sizes = written(set_sizes(docs))
    alike = ["left", "right", "n_shingles"]
    classes = sizes.filter("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first"))
    first = written(sizes.join(classes, alike).select("doc_id", "first", "n_shingles"))

    entry = Window.partitionBy("entry").orderBy("doc_id")
    index = _index(docs, *_frequent_shingles(docs, sample), percent)
    met = index.withColumn("other", F.coalesce(F.lag("doc_id").over(entry), F.lead("doc_id").over(entry))).filter("other is not null")
    members = met.join(first, "doc_id").select("entry", F.col("first").alias("doc"), F.col("first").alias("component"), "n_shingles").distinct()
    # The index is computed once; what follows reads the few entries that several documents share.
    links, members = None, written(_unconnected(written(members)))
    for last in [False] * PIVOT_ROUNDS + [True]:
        if last:
            found = _links_in_entries(members, sizes, docs, percent, tile)
        else:
            # What all copies were made from shares most entries with others: it is compared first.
            met = members.join(members.groupBy("entry").count(), "entry").groupBy("doc").agg(F.sum("count").alias("met"))
            first_in = F.max(F.struct("met", (-F.col("doc")).alias("order"), F.col("doc").alias("a"), F.col("component").alias("c")))
            pivot = members.join(met, "doc").groupBy("entry").agg(first_in.alias("p"))
            pairs = members.join(pivot.select("entry", "p.a", "p.c"), "entry").filter("a != doc and c != component")
            possible = written(_possible(pairs.select("a", F.col("doc").alias("b")).distinct(), sizes, percent))
            found = _verified(possible, docs, percent)
        links = written(found if links is None else links.unionByName(found))
        components = written(connected_components(links))
        if last:
            break
        # An entry's pivot is done with; entries whose other members are all connected need no more work.
        rest = members.join(pivot.select("entry", F.col("p.a").alias("doc")), ["entry", "doc"], "left_anti").drop("component")
        rest = rest.join(components.withColumnRenamed("id", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        members = written(_unconnected(rest))
        if members.isEmpty():
            break
    reached = first.join(components.withColumnRenamed("id", "first"), "first", "left").select("doc_id", F.coalesce("component", "first").alias("component_id")).distinct()
    return sizes.select("doc_id", "n_shingles").join(reached, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
