"""Language identification for texts that may switch between languages.

Every distinct word gets a score per language from the byte n-grams it holds.
The writing systems of its letters narrow the candidates first: a language is
considered only where training texts use that script.  A Viterbi pass over the
words then labels spans, paying a penalty for each switch.  The language of a
text is the one whose spans hold most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkgraph.llm import textarrays as ta
from linkgraph.llm.bpe import character_classes, code_points
from linkgraph.llm.samples import labelled_sample

BUCKETS = 1 << 16
SWITCH = 8.0
#: First code points of script blocks, in order; what lies between two of them counts as the first one's script.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Indic", 0x0E00: "Thai", 0x0E80: "other", 0x1100: "Hangul", 0x1200: "other", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2000: "other", 0x2C60: "Latin", 0x2C80: "other", 0x2DE0: "Cyrillic", 0x2E00: "other",
    0x3040: "Kana", 0x3100: "Han", 0x3130: "Hangul", 0x3190: "Han", 0xA000: "other", 0xAC00: "Hangul",
    0xD800: "other", 0xF900: "Han", 0xFB00: "other", 0xFF66: "Kana", 0xFFA0: "Hangul", 0x10000: "other", 0x20000: "Han",
}
_NAMES = sorted(set(SCRIPTS.values()))
_STARTS = np.array(sorted(SCRIPTS))
_KINDS = np.array([_NAMES.index(SCRIPTS[s]) for s in sorted(SCRIPTS)])


def _grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte n-grams (2 to 4) of words with a space on each side, and the word of each."""
    sizes = ends - starts + 2
    padded = np.full(int(sizes.sum()) + 3, 32, np.uint32)
    begin = np.cumsum(sizes) - sizes
    padded[ta.ragged(begin + 1, ends - starts)] = data[ta.ragged(starts, ends - starts)]
    word = np.repeat(np.arange(len(starts)), sizes)
    left = np.repeat(begin + sizes, sizes) - np.arange(len(word))
    hashes, words, value = [], [], padded[: len(word)]
    for n in range(2, 5):
        value = value * np.uint32(0x01000193) + padded[n - 1 : len(word) + n - 1]
        on = left >= n
        hashes.append((value[on] * np.uint32(0x9E3779B1)) >> np.uint32(16))
        words.append(word[on])
    return np.concatenate(hashes), np.concatenate(words)


def _letters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters per word and script."""
    joined = data[ta.ragged(starts, ends - starts)]
    at, points = code_points(joined)
    letter = character_classes()[points] == 1
    word = np.searchsorted(np.cumsum(ends - starts), at[letter], "right")
    script = _KINDS[np.searchsorted(_STARTS, points[letter], "right") - 1]
    table = np.bincount(word * len(_NAMES) + script, minlength=len(starts) * len(_NAMES)).reshape(-1, len(_NAMES))
    return table.sum(axis=1), table


@dataclass
class LanguageModel:
    """Learned languages, their n-gram log probabilities and the scripts they are written in."""

    languages: list[str]
    scores: np.ndarray
    uses_script: np.ndarray

    @classmethod
    def fit(cls, texts: pa.Array, labels: list[str]) -> "LanguageModel":
        """Count n-grams and scripts per language."""
        languages = sorted(set(labels))
        counts, letters = np.zeros((len(languages), BUCKETS)), np.zeros((len(languages), len(_NAMES)))
        label = np.array([languages.index(x) for x in labels], np.int64)
        for number in range(len(languages)):
            data, offsets = ta.text_bytes(texts.filter(pa.array(label == number)))
            data = ta.LOWER[data]
            starts, ends, _ = ta.word_spans(data, offsets)
            if len(starts):
                grams, _ = _grams(data, starts, ends)
                counts[number] = np.bincount(grams, minlength=BUCKETS)
                letters[number] = _letters(data, starts, ends)[1].sum(axis=0)
        scores = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
        return cls(languages, scores.astype(np.float32), letters >= 0.01 * np.maximum(letters.sum(axis=1, keepdims=True), 1))

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of every word per language, at most a switch apart, and its number of letters."""
        grams, word = _grams(data, starts, ends)
        scores = np.stack([np.bincount(word, row[grams], len(starts)) for row in self.scores], axis=1)
        letters, scripts = _letters(data, starts, ends)
        allowed = self.uses_script[:, scripts.argmax(axis=1)].T
        scores[~allowed & allowed.any(axis=1, keepdims=True)] = -np.inf
        scores = np.maximum(scores - scores.max(axis=1, keepdims=True), -SWITCH)
        return np.where(letters[:, None] > 0, scores, 0), letters

    def label_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, text, letters and Viterbi language of every word."""
        starts, ends, text = ta.word_spans(data, offsets)
        if not len(starts):
            return starts, ends, text, starts, starts
        data = ta.LOWER[data]
        first, word = ta.distinct(ta.span_hashes(ta.prefix_sums(data), starts, ends))
        scores, letters = self.word_scores(data, starts[first], ends[first])
        begin = np.searchsorted(text, np.arange(len(offsets) - 1))
        length = np.diff(np.append(begin, len(text)))
        order = np.argsort(-length, kind="stable")
        begin, length = begin[order], length[order]
        came = np.zeros((len(word), len(self.languages)), np.uint8)
        best = np.zeros((len(order), len(self.languages)))
        live = np.searchsorted(-length, -np.arange(length[0]), "left")
        for step, n in enumerate(live):
            at, path = begin[:n] + step, best[:n]
            top = path.argmax(axis=1)
            stay = path >= path[np.arange(n), top][:, None] - SWITCH
            came[at] = np.where(stay, np.arange(len(self.languages)), top[:, None])
            best[:n] = np.maximum(path, path[np.arange(n), top][:, None] - SWITCH) + scores[word[at]]
        label = np.zeros(len(word), np.int64)
        now = best.argmax(axis=1)
        for step in range(length[0] - 1, -1, -1):
            n = live[step]
            at = begin[:n] + step
            label[at] = now[:n]
            now[:n] = came[at, now[:n]]
        return starts, ends, text, letters[word], label


def fit_language_model(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn from at most ``per_language`` documents of each non-null ``lang``."""
    sample = labelled_sample(docs, "lang", per_language)
    return LanguageModel.fit(sample.column("text").combine_chunks(), sample.column("lang").to_pylist())


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Spans of equal language: ``doc_id, start, end`` (bytes of the text) and ``lang``; none for texts without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.text_bytes(batch.column("text"))
            starts, ends, text, _, label = model.label_words(data, offsets)
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(label, prepend=-1) != 0))
            last = np.append(new[1:], len(text)) - 1 if len(new) else new
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text[new])),
                    pa.array(starts[new] - offsets[text[new]]),
                    pa.array(ends[last] - offsets[text[new]]),
                    pa.array([model.languages[k] for k in label[new]], pa.string()),
                ],
                ["doc_id", "start", "end", "lang"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, end long, lang string")


def _predict(model: LanguageModel, text: pa.Array) -> tuple[list[str], np.ndarray]:
    share = np.zeros((len(text), max(1, len(model.languages))))
    if model.languages:
        _, _, row, letters, label = model.label_words(*ta.text_bytes(text))
        share = np.bincount(row * share.shape[1] + label, letters, share.size).reshape(share.shape)
    top, total = share.argmax(axis=1), share.sum(axis=1)
    return [model.languages[k] if n else "und" for k, n in zip(top, total)], share.max(axis=1) / np.maximum(total, 1)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``, the share of the text's letters in spans of that language.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to
    the language that sorts first.  Without any learned language all are ``und``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            names, score = _predict(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def _with_letters(text: pa.Array) -> np.ndarray:
    """Whether each text has a letter."""
    data, offsets = ta.text_bytes(text)
    starts, ends, row = ta.word_spans(data, offsets)
    return np.bincount(row, _letters(data, starts, ends)[0], len(text)) > 0 if len(starts) else np.zeros(len(text), bool)


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents, with all their columns, except those predicted ``und``: texts without any letter.

    Without any learned language nothing can be predicted, and all texts with letters stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            if model.languages:
                known = [name != "und" for name in _predict(model, batch.column("text"))[0]]
            else:
                known = _with_letters(batch.column("text"))
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
