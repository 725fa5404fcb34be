"""Pack token sequences of documents into as few fixed-length training sequences as possible.

Only lengths matter for packing, and there are at most ``limit`` of them, so
the packing is solved on the table of counts per length, whose size does not
depend on the corpus.  First a dominance reduction in the manner of Martello
and Toth permanently fixes bins that are at least as good as any alternative:
a longest piece with a partner that fills the rest exactly, with the longest
partner when no two pieces fit beside it, or alone when nothing fits.  The
shrunken instance is then packed by best fit, longest pieces first.  Documents
take their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.bpe import automaton
from linkgraph.llm.tables import written

Pattern = tuple[tuple[int, ...], int]


def token_pieces(docs: DataFrame, tokenizer: str, limit: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and cut those longer than ``limit``.

    Returns ``doc_id, piece, start, length, ids_crc32``.  All pieces of a cut
    document but the first are ``limit`` long.  A null text counts as empty and
    gives one piece that holds only the end token.  ``ids_crc32`` is taken over
    little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(tokenizer)
        for batch in ta.slices(batches):
            encoded = coder.encode(*ta.text_bytes(batch.column("text")))
            ids, lengths = encoded.token_ids().astype("<u4"), encoded.lengths() + 1
            pieces = -(-lengths // limit)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = ta.ragged(np.zeros(len(lengths), np.int64), pieces)
            short = lengths - (pieces - 1) * limit
            start = np.where(piece == 0, 0, short[doc] + (piece - 1) * limit)
            size = np.where(piece == 0, short[doc], limit)
            low = (np.cumsum(lengths - 1) - lengths + 1)[doc] + start
            last = piece == pieces[doc] - 1
            view, end = memoryview(ids).cast("B") if len(ids) else b"", np.array([end_id], "<u4").tobytes()
            sums = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(low.tolist(), (low + size - last).tolist())]
            sums = [zlib.crc32(end, s) if is_last else s for s, is_last in zip(sums, last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(size), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fix_dominant(counts: np.ndarray, limit: int) -> list[Pattern]:
    """Take provably best bins out of ``counts`` (pieces per length) and return them with their number."""
    fixed: list[Pattern] = []

    def take(*lengths: int) -> None:
        times = min(int(counts[x]) // lengths.count(x) for x in lengths)
        if times:
            fixed.append((lengths, times))
            for x in lengths:
                counts[x] -= times

    for length in range(limit, 0, -1):
        while counts[length]:
            rest = limit - length
            counts[length] -= 1
            fitting = np.flatnonzero(counts[: rest + 1])
            smallest = fitting[:1] if len(fitting) and counts[fitting[0]] > 1 else fitting[1:2]
            two_fit = len(fitting) > 0 and len(smallest) > 0 and fitting[0] + smallest[0] <= rest
            counts[length] += 1
            if not len(fitting):
                take(length)
            elif fitting[-1] == rest or not two_fit:
                take(length, int(fitting[-1]))
            else:
                break
    return fixed


def best_fit(counts: np.ndarray, limit: int) -> list[Pattern]:
    """Best fit with the longest pieces first, for all pieces of a length and all equal bins at once."""
    bins: dict[int, list[list]] = {}
    for length in range(limit, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in bins if r >= length), default=0)
            if room:
                held, number = bins[room].pop()
                if not bins[room]:
                    del bins[room]
            else:
                held, number, room = (), left, limit
            each = room // length
            full = min(number, left // each)
            more = left - full * each if full < number else 0
            for taken, times in ((each, full), (more, int(more > 0)), (0, number - full - (more > 0))):
                if times and (taken or held):
                    bins.setdefault(room - taken * length, []).append([held + (length,) * taken, times])
            left -= full * each + more
    return [(tuple(held), number) for group in bins.values() for held, number in group]


def places(patterns: list[Pattern]) -> pd.DataFrame:
    """One row per length and slot of a pattern: the ranks that go there, their first sequence and the offset."""
    rows, sequence, ranks = [], 0, {}
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, ranks.get(length, 0), sequence, offset))
            ranks[length] = ranks.get(length, 0) + times
            offset += length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, limit: int = 2048) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; pieces need ``doc_id``, ``piece`` and ``length``.

    Sequences are filled from offset 0 without gaps.  Pieces of equal length are
    ranked within hashed shares first, so a length that many pieces have is not
    sorted in one task.  An empty table packs into no sequence.
    """
    pieces = written(pieces)
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    sizes = pieces.groupBy("length", "share").count()
    counts = np.zeros(limit + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row["length"]] = row["n"]
    table = places(fix_dominant(counts, limit) + best_fit(counts, limit))
    keys = table["length"].to_numpy(np.int64) << 40 | table["rank"].to_numpy(np.int64)
    ranks, sequences, offsets = (table[c].to_numpy(np.int64) for c in ("rank", "sequence", "offset"))
    before = sizes.withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1))
    ).select("length", "share", F.coalesce("before", F.lit(0)).alias("before"))
    ranked = pieces.withColumn(
        "rank", F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ).join(before, ["length", "share"]).withColumn("rank", F.col("rank") + F.col("before")).drop("share", "before")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("rank").to_numpy()
            at = np.searchsorted(keys, frame["length"].to_numpy(np.int64) << 40 | rank, "right") - 1
            yield frame.assign(sequence_id=sequences[at] + rank - ranks[at], offset=offsets[at])

    columns = [c for c in ranked.columns if c != "rank"]
    schema = ranked.select(*columns, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.mapInPandas(place, schema)
