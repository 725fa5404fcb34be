"""Quality classifier on averaged subword embeddings.

Each word and each byte n-gram of a text is hashed to a learned vector; the
mean of these vectors goes through a softmax.  Vectors and output weights are
trained together by stochastic gradient descent in numpy on a bounded sample.
For scoring, the output weights are multiplied into the vectors once, so a
text costs one table look-up per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkgraph.llm import textarrays as ta
from linkgraph.llm.samples import labelled_sample

BUCKET_BITS = 17
GRAM_SIZES = (3, 4, 5)


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of all texts and where each text's begin, one pair per kind of feature.

    N-grams that pass the end of a text read spaces there, so a text has the same features among others as alone.
    """
    shift = np.uint32(32 - BUCKET_BITS)
    padded = np.concatenate([data, np.full(GRAM_SIZES[-1], 32, np.uint8)])
    value = np.zeros(len(data), np.uint32)
    passing = np.zeros(0, np.int64)
    for n in range(1, GRAM_SIZES[-1] + 1):
        byte = padded[n - 1 : len(data) + n - 1].copy()
        byte[passing] = 32
        value = (value + byte + np.uint32(1)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        if n in GRAM_SIZES:
            yield (value * np.uint32(0x85EBCA6B)) >> shift, offsets
        passing = np.concatenate([passing, offsets[1:][offsets[1:] >= n] - n])
    starts, ends, text = ta.word_spans(data, offsets)
    words = ta.span_hashes(ta.prefix_sums(data), starts, ends) >> np.uint64(64 - BUCKET_BITS)
    yield words.astype(np.uint32), np.searchsorted(text, np.arange(len(offsets)))


def _text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(values, dtype=np.float64))
    return total[bounds[1:]] - total[bounds[:-1]]


@dataclass
class QualityModel:
    """Per bucket the log-odds it adds, and the bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, dimensions: int = 8, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> "QualityModel":
        """Train vectors and softmax weights; classes weigh equally, so rare labels are learned too."""
        random = np.random.default_rng(seed)
        examples = []
        for k in range(len(texts)):
            data, offsets = ta.text_bytes(texts.slice(k, 1))
            found = np.concatenate([buckets for buckets, _ in features(data, offsets)])
            bucket, times = np.unique(found, return_counts=True)
            examples.append((bucket, (times / max(1, len(found))).astype(np.float32)))
        vectors = random.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
        output, bias = np.zeros((2, dimensions), np.float32), np.zeros(2, np.float32)
        weight = len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for k in random.permutation(len(examples)):
                bucket, share = examples[k]
                mean = share @ vectors[bucket]
                logits = output @ mean + bias
                chance = np.exp(logits - logits.max())
                error = (chance / chance.sum() - np.eye(2)[labels[k]]).astype(np.float32) * np.float32(min(weight[labels[k]], 5) * step)
                back = error @ output
                output -= np.outer(error, mean)
                bias -= error * 0.1
                # Shares are small; scaling them to their largest keeps every feature's step in proportion.
                vectors[bucket] -= np.outer(share / max(share.max(initial=0), 1e-9), back)
        return cls(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each text."""
        total, number = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for buckets, bounds in features(data, offsets):
            total += _text_sums(self.weights[buckets], bounds)
            number += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(number, 1) + self.bias, -50, 50)))


def fit_quality_model(docs: DataFrame, labels: DataFrame | None = None, per_label: int = 1000) -> QualityModel:
    """Learn from at most ``per_label`` documents of each ``quality``, 0 or 1, a column of ``docs`` or of ``labels``.

    Other labels are ignored.  Without any label, all texts score alike.
    """
    known = docs.filter("quality in (0, 1)") if labels is None else docs
    sample = labelled_sample(known, "quality", per_label, labels and labels.filter("quality in (0, 1)"))
    labels = np.array(sample.column("quality").to_pylist(), np.int64)
    return QualityModel.fit(sample.column("text").combine_chunks(), labels)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 (poor) to 1; null and empty texts get the score of no features, the bias alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            score = model.score(*ta.text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
