"""Word frequencies of documents in a form that can be joined with a table of distinct words.

A posting row holds one word of a few megabytes of text with the documents that use it
and how often.  Joining postings with a value per distinct word and summing by
document gives sums over all words of each text, while every word is looked at
once.  Words are runs of bytes other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta

#: Postings are made for this many bytes of text at a time, so memory does not grow with the size of documents.
BATCH_BYTES = 4 << 20


def _batch_words(batch: pa.RecordBatch, lower: bool) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of a batch; word number, row and frequency of each (word, row) that occurs."""
    strings, hashes, entries, row = [], [], [], 0
    for part in ta.slices([batch]):
        data, offsets = ta.text_bytes(part.column("text"))
        data = ta.LOWER[data] if lower else data
        starts, ends, text = ta.word_spans(data, offsets)
        values = ta.span_hashes(ta.prefix_sums(data), starts, ends)
        first, word = ta.distinct(values)
        strings.append(ta.span_strings(data, starts[first], ends[first]))
        key, times = np.unique(word << 32 | text, return_counts=True)
        entries.append((sum(map(len, hashes)) + (key >> 32), row + (key & 0xFFFFFFFF), times))
        hashes.append(values[first])
        row += part.num_rows
    if not hashes:
        return pa.array([], pa.string()), *[np.zeros(0, np.int64)] * 3
    first, word = ta.distinct(np.concatenate(hashes))
    number, row, times = (np.concatenate(x) for x in zip(*entries))
    number = word[number]
    order = np.argsort(number, kind="stable")
    return pa.concat_arrays(strings).take(pa.array(first)), number[order], row[order], times[order]


def word_postings(docs: DataFrame, lower: bool = False, known: dict[str, int] | None = None) -> DataFrame:
    """``word``, ``docs array<long>`` and ``times array<int>``: a row per word and few megabytes of documents.

    ``known`` gives values of a bounded number of frequent words.  They are
    summed on the spot: their sum per document comes under the empty word.
    """
    frequent = pa.array(list(known or {}), pa.string())
    worth = np.array([*(known or {}).values(), 0], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, BATCH_BYTES):
            words, number, row, times = _batch_words(batch, lower)
            if len(frequent):
                value = worth[pc.fill_null(pc.index_in(words, value_set=frequent), -1).to_numpy()][number]
                total = np.bincount(row, value * times, batch.num_rows).astype(np.int64)
                rest, some = value == 0, np.flatnonzero(total)
                number, row, times = (np.append(x[rest], y) for x, y in ((number, np.full(len(some), len(words))), (row, some), (times, total[some])))
                words = pa.concat_arrays([words, pa.array([""], pa.string())])
            ends = pa.array(np.searchsorted(number, np.arange(len(words) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, x) for x in (batch.column("doc_id").take(pa.array(row)), pa.array(times, pa.int32()))]
            whole = pa.RecordBatch.from_arrays([words, *lists], ["word", "docs", "times"])
            whole = whole.filter(pc.greater(pc.list_value_length(lists[0]), 0))
            for start in range(0, whole.num_rows, 10_000):
                yield whole.slice(start, 10_000)

    return docs.select("doc_id", "text").mapInArrow(run, "word string, docs array<long>, times array<int>")


def distinct_words(docs: DataFrame, counted: Column | None = None, lower: bool = False) -> DataFrame:
    """Every word of the corpus once, with its ``count`` in the documents for which ``counted`` holds (default: all)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches, BATCH_BYTES):
            words, number, row, times = _batch_words(batch, lower)
            weight = batch.column("counted").to_numpy(zero_copy_only=False)[row] * times
            counts = np.bincount(number, weight, len(words)).astype(np.int64)
            whole = pa.RecordBatch.from_arrays([words, pa.array(counts)], ["word", "count"])
            for start in range(0, len(words), 10_000):
                yield whole.slice(start, 10_000)

    flag = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    rows = docs.select("text", flag.alias("counted")).mapInArrow(run, "word string, count long")
    return rows.groupBy("word").agg(F.sum("count").alias("count"))


def sums_by_document(postings: DataFrame, values: DataFrame, **sums: Column) -> DataFrame:
    """Join postings with ``values`` on ``word`` and sum expressions of ``times`` and its columns per ``doc_id``."""
    joined = postings.join(values, "word")
    rows = joined.select("*", F.inline(F.arrays_zip(F.col("docs").alias("doc_id"), F.col("times").alias("n")))).withColumn("times", F.col("n"))
    return rows.groupBy("doc_id").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
