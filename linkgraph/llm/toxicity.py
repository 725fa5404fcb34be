"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The input at each word is a learned word vector plus the mean of learned
vectors of its character n-grams, so spellings that were never seen still
resemble known ones.  Texts are read in overlapping windows of words; forward
and backward states are pooled by attention into one probability per window,
and a text scores as its most toxic window.  The network is trained in numpy.
Only whole texts are labelled, so after a first pass over all windows a toxic
text teaches with the window the network finds most toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm import textarrays as ta
from linkgraph.llm.samples import labelled_rows

#: Windows start half a window apart, so one of them holds any passage of up to 33 words whole.
WINDOW, STRIDE = 64, 32
WORD_BITS, GRAM_BITS = 13, 15


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(x, -60)))


def _sum_rows(rows: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    """Add up the rows that have the same number."""
    order = np.argsort(number, kind="stable")
    number = number[order]
    first = np.flatnonzero(np.diff(number, prepend=-1))
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(first):
        out[number[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


@dataclass
class Words:
    """Texts as numbers of distinct words; bucket 0 of the distinct words is padding."""

    word: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Words":
        """Split lower-cased texts into words and each distinct word into byte n-grams of 3 and 4 with its borders."""
        data = ta.LOWER[data]
        starts, ends, text = ta.word_spans(data, offsets)
        hashes = ta.span_hashes(ta.prefix_sums(data), starts, ends)
        first, word = ta.distinct(hashes)
        starts, ends = starts[first], ends[first]
        sizes = ends - starts + 2
        padded = np.full(int(sizes.sum()) + 4, 32, np.uint32)
        begin = np.cumsum(sizes) - sizes
        padded[ta.ragged(begin + 1, ends - starts)] = data[ta.ragged(starts, ends - starts)]
        left = np.repeat(begin + sizes, sizes) - np.arange(int(sizes.sum()))
        value, table, keep = np.zeros(len(left), np.uint32), [], []
        for n in range(1, 5):
            value = (value + padded[n - 1 : len(left) + n - 1] + np.uint32(1)) * np.uint32(0x9E3779B1)
            value ^= value >> np.uint32(15)
            if n >= 3:
                table.append((value * np.uint32(0x85EBCA6B)) >> np.uint32(32 - GRAM_BITS))
                keep.append(left >= n)
        keep = np.stack(keep, axis=1)
        number = np.add.reduceat(keep.sum(axis=1), begin) if len(begin) else np.zeros(0, np.int64)
        return cls(
            word + 1,
            np.searchsorted(text, np.arange(len(offsets))),
            np.append(0, (hashes[first] >> np.uint64(64 - WORD_BITS)).astype(np.int64)),
            np.stack(table, axis=1)[keep],
            np.concatenate([[0, 0], np.cumsum(number)]),
            hashes[first],
        )

    @classmethod
    def joined(cls, parts: list["Words"]) -> "Words":
        """Texts that were split apart, with one number for each distinct word of all."""
        hashes = np.concatenate([part.hashes for part in parts])
        first, number = ta.distinct(hashes)
        before = np.cumsum([0, *(len(part.hashes) for part in parts)])
        words = [number[start + part.word - 1] + 1 for start, part in zip(before, parts)]
        ends = np.cumsum([0, *map(len, words)])
        sizes = np.concatenate([np.diff(part.gram_bounds)[1:] for part in parts])
        # Distinct words are numbered as they first appear, so their n-grams are already in order.
        new = np.zeros(len(hashes), bool)
        new[first] = True
        grams = np.concatenate([part.grams for part in parts])[np.repeat(new, sizes)]
        return cls(
            np.concatenate(words),
            np.concatenate([[0], *(start + part.bounds[1:] for start, part in zip(ends, parts))]),
            np.append(0, np.concatenate([part.buckets[1:] for part in parts])[first]),
            grams,
            np.concatenate([[0, 0], np.cumsum(sizes[first])]),
            hashes[first],
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all windows, a column each and padded with 0, and the text of each; empty texts have none."""
        sizes = np.diff(self.bounds)
        number = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
        text = np.repeat(np.arange(len(sizes)), number)
        start = self.bounds[text] + STRIDE * ta.ragged(np.zeros(len(sizes), np.int64), number)
        word, end = np.append(self.word, 0).astype(np.int32), self.bounds[text + 1]
        window = np.zeros((WINDOW, len(text)), np.int32)
        for t in range(WINDOW):
            window[t] = np.where(start + t < end, word[np.minimum(start + t, len(self.word))], 0)
        return window, text


@dataclass
class ToxicityModel:
    """Word and n-gram vectors, two recurrent layers, attention and output weights."""

    size: int = 8
    inputs: int = 8
    seed: int = 5
    p: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        h, d = self.size, self.inputs
        shapes = {"words": (1 << WORD_BITS, d), "grams": (1 << GRAM_BITS, d), "attend": (2 * h,), "out": (2 * h,), "bias": (1,)}
        for side in "fb":
            shapes |= {f"x{side}": (3 * h, d), f"u{side}": (3 * h, h), f"c{side}": (3 * h, 1)}
        for name, shape in shapes.items():
            scale = {"words": 0.01, "grams": 0.3, "bias": 0, "attend": 0.3}.get(name, 0 if name[0] == "c" else 1 / np.sqrt(shape[-1]))
            self.p[name] = (random.standard_normal(shape) * scale).astype(np.float32)

    def word_vectors(self, words: Words, block: int = 8192) -> np.ndarray:
        """Input vector of every distinct word."""
        vectors = self.p["words"][words.buckets]
        # A few words at a time: the vectors of all their n-grams take many times the memory of the result.
        for start in range(1, len(vectors), block):
            bounds = words.gram_bounds[start : start + block + 1]
            grams = self.p["grams"][words.grams[bounds[0] : bounds[-1]]]
            vectors[start : start + block] += np.add.reduceat(grams, bounds[:-1] - bounds[0], axis=0) / np.diff(bounds).astype(np.float32)[:, None]
        return vectors

    def _read(self, side: str, gates: np.ndarray, window: np.ndarray, keep: list | None) -> np.ndarray:
        """States after every word, read forwards (f) or backwards (b); padding leaves the state as it is."""
        h, u = self.size, self.p[f"u{side}"]
        states = np.zeros((WINDOW, h, window.shape[1]), np.float32)
        state, real = np.zeros((h, window.shape[1]), np.float32), (window > 0).astype(np.float32)
        for t in range(WINDOW) if side == "f" else range(WINDOW - 1, -1, -1):
            x = gates[window[t]].T
            rz = _sigmoid(x[: 2 * h] + u[: 2 * h] @ state)
            r, z = rz[:h], rz[h:] * real[t]
            new = np.tanh(x[2 * h :] + u[2 * h :] @ (r * state))
            if keep is not None:
                keep.append((t, state, r, z, new))
            state = state + z * (new - state)
            states[t] = state
        return states

    def forward(self, vectors: np.ndarray, window: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logit of every window."""
        steps = {"f": None if keep is None else [], "b": None if keep is None else []}
        states = np.concatenate(
            [self._read(s, vectors @ self.p[f"x{s}"].T + self.p[f"c{s}"].T, window, steps[s]) for s in "fb"], axis=1
        )
        weight = np.einsum("thn,h->tn", states, self.p["attend"])
        weight[window == 0] = -1e9
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("thn,tn->hn", states, weight)
        if keep is not None:
            keep.update(steps=steps, states=states, weight=weight, pooled=pooled)
        return self.p["out"] @ pooled + self.p["bias"]

    def gradients(self, vectors: np.ndarray, window: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy; ``vectors`` holds that of the input vectors."""
        keep: dict = {}
        error = ((_sigmoid(self.forward(vectors, window, keep)) - label) / len(label)).astype(np.float32)
        states, weight, h = keep["states"], keep["weight"], self.size
        out = {"out": keep["pooled"] @ error, "bias": error.sum(keepdims=True), "vectors": np.zeros_like(vectors)}
        pooled = self.p["out"][:, None] * error
        score = np.einsum("thn,hn->tn", states, pooled)
        score = weight * (score - (weight * score).sum(axis=0))
        out["attend"] = np.einsum("thn,tn->h", states, score)
        flow = weight[:, None] * pooled + score[:, None] * self.p["attend"][None, :, None]
        for k, side in enumerate("fb"):
            u, back = self.p[f"u{side}"], np.zeros((h, window.shape[1]), np.float32)
            du, flows = np.zeros_like(u), np.zeros((WINDOW, window.shape[1], 3 * h), np.float32)
            for t, state, r, z, new in reversed(keep["steps"][side]):
                back = back + flow[t, k * h : (k + 1) * h]
                dnew = back * z * (1 - new * new)
                dz = back * (new - state) * z * (1 - z)
                through = u[2 * h :].T @ dnew
                dr = through * state * r * (1 - r)
                drz = np.concatenate([dr, dz])
                du += np.concatenate([drz @ state.T, dnew @ (r * state).T])
                flows[t] = np.concatenate([drz, dnew]).T
                back = back * (1 - z) + through * r + u[: 2 * h].T @ drz
            gates = _sum_rows(flows.reshape(-1, 3 * h), window.ravel(), len(vectors))
            out[f"u{side}"], out[f"c{side}"] = du, gates.sum(axis=0)[:, None]
            out[f"x{side}"] = gates.T @ vectors
            out["vectors"] += gates @ self.p[f"x{side}"]
        return out

    def fit(self, texts: pa.Array, labels: np.ndarray, epochs: int = 5, batch: int = 256, rate: float = 0.02) -> "ToxicityModel":
        """Train with Adam on windows; from the third pass on, a toxic text gives only its most toxic window.

        Clean windows that score high are then drawn more often.
        """
        # Texts are cut into words a few at a time, or a large sample would need many times its size.
        parts = ta.slices([pa.RecordBatch.from_arrays([texts], ["text"])], 1 << 20)
        words = Words.joined([Words.of(*ta.text_bytes(part.column("text"))) for part in parts] or [Words.of(*ta.text_bytes(texts))])
        window, text = words.windows()
        random, label = np.random.default_rng(self.seed), labels[text].astype(np.float32)
        gram_word = np.repeat(np.arange(len(words.buckets), dtype=np.int32), np.diff(words.gram_bounds))
        share = 1 / np.maximum(np.diff(words.gram_bounds), 1)[gram_word].astype(np.float32)
        memory = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in self.p.items()}
        step = 0
        for epoch in range(epochs):
            used = np.arange(len(text))
            if epoch >= 2:
                scores = self.scores(words, window)
                order = np.lexsort((-scores, text))
                best = order[np.diff(text[order], prepend=-1) != 0]
                clean = np.flatnonzero(label == 0)
                hard = clean[np.argsort(-scores[clean])[: len(clean) // 20]]
                used = np.concatenate([best[label[best] == 1], clean, np.repeat(hard, 10)])
            toxic, clean = used[label[used] == 1], used[label[used] == 0]
            if not len(toxic) or not len(clean):
                self.p["bias"][:] = 10.0 if len(toxic) else -10.0
                return self
            for _ in range(max(60, (len(toxic) + len(clean)) // (2 * batch))):
                some = np.concatenate([random.choice(toxic, batch // 2), random.choice(clean, batch // 2)])
                local, inverse = np.unique(window[:, some], return_inverse=True)
                if local[0] != 0:
                    local, inverse = np.append(0, local), inverse + 1
                vectors = self._vectors_of(words, local)
                # Half of the words are known by their spelling alone, or rare words would be learned by heart.
                whole = (random.random(len(local)) < 0.5)[:, None]
                vectors -= np.where(whole, 0, self.p["words"][words.buckets[local]])
                found = self.gradients(vectors, inverse.reshape(WINDOW, -1), label[some])
                by_word = np.zeros((len(words.buckets), self.inputs), np.float32)
                by_word[local] = found.pop("vectors")
                by_word[0] = 0
                entries = ta.ragged(words.gram_bounds[local], np.diff(words.gram_bounds)[local])
                found["words"] = _sum_rows(by_word[local] * whole, words.buckets[local], len(self.p["words"]))
                found["grams"] = _sum_rows(by_word[gram_word[entries]] * share[entries][:, None], words.grams[entries], len(self.p["grams"]))
                step += 1
                for name, gradient in found.items():
                    mean, square = memory[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    self.p[name] -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        self._centre(self.scores(words, window), text, labels)
        return self

    def _centre(self, scores: np.ndarray, text: np.ndarray, labels: np.ndarray) -> None:
        """Shift the bias so that 0.5 is where whole texts, by their worst window, are told apart best."""
        worst = np.zeros(len(labels))
        np.maximum.at(worst, text, scores)
        worst = np.clip(worst, 1e-7, 1 - 1e-7)
        logit = np.log(worst / (1 - worst))
        order = np.argsort(logit)
        wrong = np.cumsum(labels[order] == 1) + np.cumsum((labels[order] == 0)[::-1])[::-1] - (labels[order] == 0)
        best = np.flatnonzero(wrong == wrong.min())
        low, high = logit[order[best[0]]], logit[order[min(best[-1] + 1, len(order) - 1)]]
        # New clean texts come closer to the limit than those learned from.
        self.p["bias"] -= np.float32(0.2 * low + 0.8 * high)

    def _vectors_of(self, words: Words, local: np.ndarray) -> np.ndarray:
        number = np.diff(words.gram_bounds)[local]
        part = Words(words.word, words.bounds, words.buckets[local], words.grams[ta.ragged(words.gram_bounds[local], number)], np.append(0, np.cumsum(number)), words.hashes)
        return self.word_vectors(part)

    def scores(self, words: Words, window: np.ndarray, block: int = 1024) -> np.ndarray:
        """Probability of every window."""
        vectors = self.word_vectors(words)
        parts = [self.forward(vectors, window[:, k : k + block]) for k in range(0, window.shape[1], block)]
        return _sigmoid(np.concatenate(parts)) if parts else np.zeros(0)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame | None = None, per_label: int = 1500) -> ToxicityModel:
    """Learn from at most ``per_label`` documents of each ``toxic``, 0 or 1, a column of ``docs`` or of ``labels``.

    Other labels are ignored.  Where one label is missing, all texts get the other.
    The network is trained inside a task, since that takes many times the
    memory of the sample; only its weights come back.
    """
    known = docs.filter("toxic in (0, 1)") if labels is None else docs
    rows = labelled_rows(known, "toxic", per_label, labels and labels.filter("toxic in (0, 1)"))
    rows = rows.select("text", F.col("toxic").cast("long").alias("toxic"), "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = list(batches)
        text, toxic = (pa.chunked_array([batch.column(name) for batch in sample], kind) for name, kind in (("text", pa.string()), ("toxic", pa.int64())))
        model = ToxicityModel().fit(text.combine_chunks(), toxic.to_numpy())
        yield pa.RecordBatch.from_pydict({"name": list(model.p), "weights": pa.array([w.ravel() for w in model.p.values()], pa.list_(pa.float32()))})

    trained = rows.repartition(1).sortWithinPartitions("place", "toxic", "text").mapInArrow(run, "name string, weights array<float>").toArrow()
    # Without any row no task trains; such a model calls nothing toxic.
    model = ToxicityModel().fit(pa.array([], pa.string()), np.zeros(0, np.int64))
    for name, weights in zip(trained.column("name").to_pylist(), trained.column("weights").combine_chunks()):
        model.p[name] = weights.values.to_numpy().reshape(model.p[name].shape).copy()
    return model


def _score(model: ToxicityModel, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text its highest window probability, number of windows and first window with that probability."""
    words = Words.of(*ta.text_bytes(column))
    window, text = words.windows()
    scores = model.scores(words, window)
    number = np.bincount(text, minlength=len(column))
    best, worst = np.zeros(len(column)), np.zeros(len(column), np.int64)
    np.maximum.at(best, text, scores)
    top = np.flatnonzero(scores == best[text])[::-1]
    worst[text[top]] = top
    return best, number, worst - np.cumsum(number) + number


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, of the most toxic window), ``n_windows`` and ``worst_window`` (from 0).

    Null texts and texts without words have no window: score 0 and no worst
    window.  Of equally toxic windows the first is named.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            best, number, worst = _score(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(best), pa.array(number), pa.array(worst, mask=number == 0)],
                ["doc_id", "score", "n_windows", "worst_window"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, n_windows long, worst_window long")


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score below ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            yield batch.filter(pa.array(_score(model, batch.column("text"))[0] < limit))

    return docs.mapInArrow(run, docs.schema)
