"""Language-model scores that sum over all segmentations of a text into subword pieces.

The pieces are those of an existing vocabulary; their unigram probabilities are
learned from the words of the training documents.  The probability of a word
is the sum over all ways to segment it, computed by a forward recursion in log
space over the lattice of pieces, and a text is the product of its words and
of one end piece.  Words repeat, so each distinct word of the corpus is scored
once and joined with the word frequencies of the documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.postings import distinct_words, sums_by_document, word_postings
from linkgraph.llm.tables import written

SMOOTHING = 0.5


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, ta.StringTable]:
    """The vocabulary and a table of its pieces as bytes; a space stands for the start of a word."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    strings = {}
    for number in range(model.get_piece_size()):
        if model.is_byte(number):
            strings.setdefault(bytes([int(model.id_to_piece(number)[3:5], 16)]), number)
    for number in range(model.get_piece_size()):
        if not (model.is_byte(number) or model.is_control(number) or model.is_unknown(number)):
            strings[model.id_to_piece(number).replace("▁", " ").encode()] = number
    return model, ta.StringTable(strings)


def piece_counts(words: DataFrame, model_file: str) -> DataFrame:
    """How often the vocabulary's own encoder uses each piece when every ``word`` occurs ``count`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _pieces(model_file)
        uses = np.zeros(model.get_piece_size())
        for batch in batches:
            ids = model.encode(batch.column("word").to_pylist(), num_threads=1)
            lengths = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int64, int(lengths.sum()))
            uses += np.bincount(flat, np.repeat(batch.column("count").to_numpy(), lengths), len(uses))
        used = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(uses[used])], ["piece", "uses"])

    rows = words.filter("count > 0").select("word", "count").mapInArrow(run, "piece int, uses double")
    return rows.groupBy("piece").agg(F.sum("uses").alias("uses"))


def marginal_log10(words: list[bytes], table: ta.StringTable, scores: np.ndarray) -> np.ndarray:
    """log10 of the summed probability of all segmentations of each word; ``scores`` are natural logs by piece."""
    result = np.zeros(len(words))
    base = ta.StringTable.BASE
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    for rows in ta.by_length(sizes):
        size, n = int(sizes[rows[0]]), len(rows)
        # Only the last few positions can begin a piece: a ring of them is kept.
        window = min(size, table.longest)
        hashes, forward = np.zeros((window, n), np.uint64), np.full((window, n), -np.inf)
        total = np.zeros(n)
        for end in range(1, size + 1):
            hashes[(end - 1) % window], forward[(end - 1) % window] = 0, total
            hashes *= base
            hashes += data[starts[rows] + end - 1].astype(np.uint64) + np.uint64(1)
            live = min(end, window)
            piece = table.find(hashes[:live].ravel()).reshape(live, n)
            paths = np.where(piece >= 0, forward[:live] + scores[piece], -np.inf)
            best = paths.max(axis=0)
            total = best + np.log(np.exp(paths - best).sum(axis=0))
        result[rows] = total / np.log(10)
    return result


def word_scores(words: DataFrame, model_file: str, scores: np.ndarray) -> DataFrame:
    """``word``, ``count`` and ``word_score``: the log10 probability of the word under the lattice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _pieces(model_file)
        for batch in batches:
            marked = [b" " + w.encode() for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marginal_log10(marked, table, scores))], ["word", "count", "word_score"])

    return words.select("word", "count").mapInArrow(run, "word string, count long, word_score double")


def score_texts(docs: DataFrame, training: Column, model_file: str) -> DataFrame:
    """Score every text, learning from the documents for which ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.  A-Z
    is lower-cased; the tokens of a text are its words and one end.
    ``base_score`` is the smoothed log10 probability from whole-word counts,
    ``score`` that of the subword lattice.  A null or empty text is a single
    end.  Without training documents every count is 0 and all pieces are
    equally likely.  Rows that share a ``doc_id`` are parts of one document.
    """
    words = written(distinct_words(docs, training, lower=True))
    seen = words.agg(F.sum("count").alias("total"), F.count(F.when(F.col("count") > 0, 1)).alias("distinct")).first()
    ends = docs.filter(training).count()
    total, distinct = (seen["total"] or 0) + ends, seen["distinct"] + (ends > 0)
    model, _ = _pieces(model_file)
    uses = np.full(model.get_piece_size() + 1, SMOOTHING)
    for row in piece_counts(words, model_file).collect():
        uses[row["piece"]] += row["uses"]
    uses[-1] += ends
    scores = np.log(uses / uses.sum())

    below = float(np.log10(total + 0.5 * (distinct + 1)))
    sums = sums_by_document(
        word_postings(docs, lower=True),
        word_scores(words, model_file, scores[:-1]).withColumn("log_count", F.log10(F.col("count") + 0.5)),
        n_words=F.col("times"),
        n_known=F.when(F.col("count") > 0, F.col("times")).otherwise(0),
        base=F.col("times") * F.col("log_count"),
        lattice=F.col("times") * F.col("word_score"),
    )
    parts = docs.groupBy("doc_id").agg(F.count("*").alias("ends")).alias("d").join(sums.alias("s"), F.expr("d.doc_id <=> s.doc_id"), "left")
    zero = F.lit(0).cast("long")
    n_tokens = F.coalesce("n_words", zero) + F.col("ends")
    return parts.select(
        "d.doc_id",
        n_tokens.alias("n_tokens"),
        (F.coalesce("n_known", zero) + (F.col("ends") if ends else zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.coalesce("base", F.lit(0.0)) + F.col("ends") * float(np.log10(ends + 0.5)) - n_tokens * below).alias("base_score"),
        (F.coalesce("lattice", F.lit(0.0)) + F.col("ends") * float(scores[-1] / np.log(10))).alias("score"),
    )
