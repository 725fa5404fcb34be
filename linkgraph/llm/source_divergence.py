"""How far the word use of each source departs from that of other sources in its language.

Only terms found in a few documents of a language count.  They are found by
refining prefixes: one pass over the texts counts the documents that hold each
prefix of a few bytes, the next one extends only prefixes found often enough,
and the last one counts whole terms.  So the many rare terms of a large corpus
are dropped before they are ever grouped.

Which prefixes stay is handed to the next pass as a bitmap of fixed size.  Two
prefixes that share a bit can only keep each other alive; the last count is
exact and made per whole term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.tables import written

#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Size of the bitmap of prefixes that stay: 8 MB, whatever the corpus.
BITMAP_BITS = 1 << 26
SLICE_BYTES = 3 << 20
#: A task adds up this many prefix counts before it passes them on.
HELD_PREFIXES = 1 << 19

# ASCII letters in lower case and all bytes of other characters; what separates terms becomes a space.
_TERM_BYTES = ta.LOWER.copy()
_TERM_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = 0x20


class _Terms:
    """Terms of a slice of documents that the prefixes kept so far allow."""

    def __init__(self, part: pa.RecordBatch, length: int, kept: np.ndarray | None):
        data, offsets = ta.text_bytes(part.column("text"))
        self.data = _TERM_BYTES[data]
        self.starts, self.ends, self.text = ta.word_spans(self.data, offsets)
        self.sums = ta.prefix_sums(self.data)
        langs = part.column("lang").dictionary_encode()
        self.lang_hash = pd.util.hash_array(langs.dictionary.to_numpy(zero_copy_only=False))[langs.indices.to_numpy()]
        if kept is not None:
            slot = self.keys(length) % np.uint64(BITMAP_BITS)
            stay = kept[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 == 1
            self.starts, self.ends, self.text = self.starts[stay], self.ends[stay], self.text[stay]

    def keys(self, length: int | None) -> np.ndarray:
        """A hash of language and prefix of every term; without a length, of the whole term."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        return ta.mix(ta.span_hashes(self.sums, self.starts, ends) ^ self.lang_hash[self.text])


def _prefix_documents(docs: DataFrame, length: int, shorter: int, kept: np.ndarray | None) -> DataFrame:
    """``prefix`` (a hash of language and prefix) and ``docs``: the number of documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in ta.slices(batches, SLICE_BYTES):
            terms = _Terms(part, shorter, kept)
            number, keys = pd.factorize(terms.keys(length))
            once = pd.unique(number * part.num_rows + terms.text)
            number, held = pd.factorize(np.concatenate([held, keys]))
            counts = np.bincount(number, np.concatenate([counts, np.bincount(once // part.num_rows, minlength=len(keys))])).astype(np.int64)
            if len(held) > HELD_PREFIXES:
                yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], ["prefix", "docs"])
                held, counts = held[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], ["prefix", "docs"])

    return docs.mapInArrow(run, "prefix long, docs long").groupBy("prefix").agg(F.sum("docs").alias("docs"))


def _bitmap(prefixes: DataFrame) -> np.ndarray:
    """One bit per hashed prefix, set in Spark; at most ``BITMAP_BITS`` bits reach the driver."""
    slot = F.pmod(F.col("prefix"), F.lit(BITMAP_BITS)) + 1
    parts = prefixes.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        start = (row["part"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _term_counts(docs: DataFrame, length: int, kept: np.ndarray) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and its ``docs``, for terms whose prefix stayed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches, SLICE_BYTES):
            terms = _Terms(part, length, kept)
            sources = part.column("source").dictionary_encode()
            source_hash = pd.util.hash_array(sources.dictionary.to_numpy(zero_copy_only=False))[sources.indices.to_numpy()]
            first, number = ta.distinct(ta.mix(terms.keys(None) + source_hash[terms.text]))
            once = pd.unique(number * part.num_rows + terms.text)
            row = pa.array(terms.text[first])
            columns = [
                part.column("lang").take(row), part.column("source").take(row), ta.span_strings(terms.data, terms.starts[first], terms.ends[first]),
                pa.array(np.bincount(number, minlength=len(first))), pa.array(np.bincount(once // part.num_rows, minlength=len(first))),
            ]
            whole = pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])
            for start in range(0, whole.num_rows, 50_000):
                yield whole.slice(start, 50_000)

    rows = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _shares(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """``1 + SCALE * counts // whole`` for counts up to ``whole``, in steps that fit 64 bits."""
    share = np.zeros(np.broadcast_shapes(counts.shape, whole.shape), np.int64)
    rest = counts
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def _pair_sums(terms: DataFrame) -> DataFrame:
    """Divergence of every two sources of a language: ``lang``, ``place``, ``other`` and ``value``.

    ``terms`` has, per term, the ``places`` of the sources that use it, how
    often (``counts``), and the ``wholes`` of all sources of the language.
    Tasks add up their terms, so only sums leave them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.filter(pc.equal(langs.indices, code))
                whole = np.array(rows.column("wholes")[0].as_py(), np.int64)
                total = np.zeros((len(whole), len(whole)), np.int64)
                step = max(1, (1 << 20) // len(whole))
                for start in range(0, rows.num_rows, step):
                    part = rows.slice(start, step)
                    counts = np.zeros((part.num_rows, len(whole)), np.int64)
                    lengths = pc.list_value_length(part.column("places")).to_numpy()
                    counts[np.repeat(np.arange(part.num_rows), lengths), part.column("places").flatten().to_numpy()] = part.column("counts").flatten().to_numpy()
                    share = _shares(counts + 1, whole)
                    for place in range(len(whole)):
                        total[place] += ((share[:, place : place + 1] - share) ** 2 // share).sum(axis=0)
                place, other = np.nonzero(~np.eye(len(whole), dtype=bool))
                arrays = [pa.array([lang] * len(place), pa.string()), pa.array(place), pa.array(other), pa.array(total[place, other])]
                yield pa.RecordBatch.from_arrays(arrays, ["lang", "place", "other", "value"])

    sums = terms.select("lang", "places", "counts", "wholes").mapInArrow(run, "lang string, place long, other long, value long")
    return sums.groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))


def _share(count: str, whole: str) -> Column:
    return F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * {SCALE}) div cast({whole} as decimal(20, 0))")


def source_divergence(documents: DataFrame, least_docs: int = 3, most_terms: int = 200, lengths: tuple[int, ...] = (5, 9)) -> DataFrame:
    """Report ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` per source of a language.

    Terms are runs of ASCII letters, in lower case, and of all other
    characters beyond ASCII; those in at least ``least_docs`` documents of a
    language are kept.  A term's share in a source is ``1 + SCALE * (count + 1)
    // (all + kept terms)``, and ``(p - q)**2 // q`` tells how far share p lies
    from share q.  Part ``pair`` sums that over all kept terms against each other
    source; part ``term`` ranks the terms that a source uses more than its
    language does, up to ``most_terms``.

    ``lengths`` are the prefix lengths, in bytes, of the refining passes.  Null
    text, language and source are empty; every row is a document of its own,
    repeated ones too; a source without terms is reported; no rows give no report.
    """
    docs = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept, shorter = None, 0
    for length in lengths:
        kept, shorter = _bitmap(_prefix_documents(docs, length, shorter, kept).filter(F.col("docs") >= least_docs)), length
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = written(docs.select("lang", "source").distinct().withColumn("place", place))
    counts = _term_counts(docs, shorter, kept).join(groups, ["lang", "source"])
    entries = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("place", "n")).alias("uses"))
    terms = written(entries.filter(F.col("docs") >= least_docs).select("lang", "term", "n", F.col("uses.place").alias("places"), F.col("uses.n").alias("counts")))

    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline(F.arrays_zip(F.col("places").alias("place"), F.col("counts").alias("n"))))
    used = uses.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("v"), (F.sum("n") + F.count("*")).alias("lang_whole"))
    groups = groups.join(used, ["lang", "place"], "left").join(sizes, "lang", "left").fillna(0)
    groups = written(groups.select("lang", "source", "place", (F.col("n") + F.col("v")).alias("whole"), "lang_whole"))

    wholes = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "whole"))).alias("g")).select("lang", F.col("g.whole").alias("wholes"))
    others = groups.select("lang", F.col("place").alias("other"), F.col("source").alias("item"))
    # All pairs of sources are the report itself; pairs in a language without terms have the value 0.
    pairs = groups.join(others, "lang").filter("place != other").join(_pair_sums(terms.join(wholes, "lang")), ["lang", "place", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    apart = uses.join(groups, ["lang", "place"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _share("n", "whole").alias("p"), _share("lang_n", "lang_whole").alias("q"))
    apart = apart.filter("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q")).drop("p", "q")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(apart.select("*", rank).filter(F.col("rank") <= most_terms))
