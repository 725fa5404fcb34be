"""Byte-level BPE through a tokenization automaton.

The merge list defines a deterministic automaton whose arcs are tokens and
which accepts exactly the token sequences BPE produces.  It starts
with one state and an arc per byte.  Each merge (u, v) adds a gadget: the
state behind u loses its arc v, and a new arc uv enters wherever u entered
and leaves to wherever v left.  The state reached depends only on the last
token, so a state is stored as the difference its gadget made: which merge
made the token, from which two parts.  Arcs are not built in advance, as a full
table has an entry for every pair of tokens: :meth:`MergeAutomaton.follows`
derives an arc when it is first asked for, by undoing merges, and caches it.

Because every byte string has exactly one accepted path, a word is encoded
from left to right: for each prefix the last token is the one vocabulary
entry ending there that may follow the path so far.  All distinct words of a
slice of text advance together.  Decoding emits the bytes on the arcs.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from linkgraph.llm import textarrays as ta

LONG_WORD = 96
_NEVER = 1 << 40
_LETTER, _NUMBER, _WHITE = 1, 2, 3


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@functools.cache
def character_classes() -> np.ndarray:
    """For each code point: letter, number, white space or 0 for anything else."""
    points = np.array([*range(0xD800), *range(0xE000, 0x110000)], np.uint32)
    text = points.tobytes().decode("utf-32-le")
    kinds = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_WHITE, r"\s+")):
        for match in regex.finditer(pattern, text):
            kinds[points[match.start() : match.end()]] = kind
    return kinds


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and code point of every character of valid UTF-8."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = data[at].astype(np.uint32)
    some = np.flatnonzero(points >= 0xC0)
    lead = points[some]
    more = (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0) + 1
    value = lead & (0x3F >> more)
    for k in range(1, 4):
        on = more >= k
        value[on] = (value[on] << 6) | (data[at[some[on]] + k] & 0x3F)
    points[some] = value
    return at, points


class MergeAutomaton:
    """Encoder and decoder for one byte-level BPE file in the tokenizers library's JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        alphabet = byte_alphabet()
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.labels = [b""] * size
        for token, number in vocabulary.items():
            if token.encode() not in self.special:
                self.labels[number] = bytes(alphabet[c] for c in token)
        for token, number in self.special.items():
            self.labels[number] = token
        self.lengths = np.array([len(x) for x in self.labels])
        self.born = np.zeros(size, np.int64)
        self.left = np.zeros(size, np.int64)
        self.right = np.zeros(size, np.int64)
        arcs = {}
        for time, merge in enumerate(merges, 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v, token = vocabulary[left], vocabulary[right], vocabulary[left + right]
            if self.born[token]:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.born[token], self.left[token], self.right[token] = time, u, v
            arcs[(u << 20) | v] = time
        self._pairs = np.array(sorted(arcs), np.int64)
        self._times = np.array([arcs[k] for k in self._pairs], np.int64)
        self._known = np.full(1 << 22, -1, np.int64)
        self._open = np.zeros(1 << 22, bool)
        self.tokens = {x: i for i, x in enumerate(self.labels) if x and x not in self.special}
        self._table = ta.StringTable(self.tokens)

    def _arc(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether the automaton has the arc, read by undoing gadgets from the latest to the first."""
        found = np.ones(len(before), bool)
        rows, limit = np.arange(len(before)), np.full(len(before), _NEVER)
        while len(rows):
            key = (before << 20) | token
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            cut = (self._pairs[at] == key) & (self._times[at] < limit)
            found[rows[cut]] = False
            on = ~cut & ((self.born[before] > 0) | (self.born[token] > 0))
            rows, before, token = rows[on], before[on], token[on]
            # Of equal merges the leftmost happens first, so the right one is undone first.
            newer = self.born[before] > self.born[token]
            limit = np.where(newer, self.born[before], self.born[token] + 1)
            before, token = np.where(newer, self.right[before], before), np.where(newer, token, self.left[token])
        return found

    def follows(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Whether each token may stand directly after the other, from the transition table."""
        key = (before.astype(np.int64) << 20) | token
        slot = (key * 0x9E3779B1 >> 13) & (len(self._known) - 1)
        result = self._open[slot]
        new = np.flatnonzero(self._known[slot] != key)
        if len(new):
            fresh, back = np.unique(key[new], return_inverse=True)
            value = self._arc(fresh >> 20, fresh & 0xFFFFF)
            result[new] = value[back]
            at = (fresh * 0x9E3779B1 >> 13) & (len(self._known) - 1)
            at, one = np.unique(at, return_index=True)
            self._known[at], self._open[at] = fresh[one], value[one]
        return result

    def _encode_long(self, word: bytes) -> list[int]:
        last = [-1] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            starts, tokens = [], []
            for start in range(max(0, end - self._table.longest), end):
                token = self.tokens.get(word[start:end])
                if token is not None:
                    starts.append(start)
                    tokens.append(token)
            before = np.array([last[s] for s in starts])
            allowed = (before < 0) | self.follows(np.maximum(before, 0), np.array(tokens))
            last[end] = tokens[int(np.flatnonzero(allowed)[0])]
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= len(self.labels[last[end]])
        return ids[::-1]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the byte spans end to end, and how many each span has."""
        sizes, counts = ends - starts, np.zeros(len(starts), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        for rows in ta.by_length(sizes):
            size = int(sizes[rows[0]])
            if size > LONG_WORD:
                for row in rows:
                    word = data[starts[row] : ends[row]].tobytes()
                    ids = [self.special[word]] if word in self.special else self._encode_long(word)
                    counts[row] = len(ids)
                    parts.append((np.array([row]), np.array([ids])))
                continue
            ids, number = self._encode_equal(np.ascontiguousarray(data[starts[rows] + np.arange(size)[:, None]]))
            for word, token in self.special.items():
                if len(word) == size:
                    same = np.all(data[starts[rows] + np.arange(size)[:, None]].T == np.frombuffer(word, np.uint8), axis=1)
                    ids[same, -1], number[same] = token, 1
            counts[rows] = number
            parts.append((rows, ids))
        flat, before = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts) - counts
        for rows, ids in parts:
            width = ids.shape[1]
            keep = np.arange(width) >= width - counts[rows][:, None]
            flat[ta.ragged(before[rows], counts[rows])] = ids[keep]
        return flat, counts

    def _encode_equal(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words of one length, given as a row per byte position: ids right-aligned, and their number."""
        size, n = letters.shape
        last = np.full((size + 1, n), -1, np.int32)
        hashes = np.zeros((size, n), np.uint64)
        base = ta.StringTable.BASE
        for end in range(1, size + 1):
            byte = letters[end - 1].astype(np.uint64) + np.uint64(1)
            first = max(0, end - self._table.longest)
            hashes[first:end] = hashes[first:end] * base + byte
            token = self._table.find(hashes[first:end].ravel()).reshape(end - first, n)
            start, word = np.nonzero(token >= 0)
            token, before = token[start, word], last[start + first, word]
            allowed = before < 0
            rest = np.flatnonzero(~allowed)
            allowed[rest] = self.follows(before[rest], token[rest])
            last[end, word[allowed]] = token[allowed]
        ids, number = np.zeros((n, size), np.int32), np.zeros(n, np.int64)
        left, live = np.full(n, size), np.arange(n)
        while len(live):
            number[live] += 1
            token = last[left[live], live]
            ids[live, size - number[live]] = token
            left[live] -= self.lengths[token]
            live = live[left[live] > 0]
        return ids, number

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte spans of the pre-split words.

        Letters, numbers and other signs form words of their own, each with one
        space before it; English endings such as 's after an apostrophe are cut
        off; white space before a word leaves its last character to stand alone
        or with the word.  Special tokens in a text are words of their own.
        """
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, points = code_points(data)
        kind = character_classes()[points]
        begins = np.zeros(len(at) + 4, bool)
        begins[np.searchsorted(at, offsets[:-1][offsets[:-1] < len(data)])] = True
        begins[len(at)] = True
        inner = []
        text = data.tobytes()
        for special in self.special:
            found = text.find(special)
            while found >= 0:
                low, high = np.searchsorted(at, [found, found + len(special)])
                if not begins[low + 1 : high].any():
                    begins[[low, high]] = True
                    inner.append((low, high))
                    found += len(special) - 1
                found = text.find(special, found + 1)
        run = begins[:-4].copy()
        run[1:] |= kind[1:] != kind[:-1]
        start = np.append(run, [True] * 4)
        white, blank = kind == _WHITE, points == 32
        joint = ~white[1:] & white[:-1] & ~begins[1 : len(at)]
        start[:-5][joint] = True
        start[1:-4][joint & blank[:-1]] = False
        self._cut_endings(points, begins, start)
        for low, high in inner:
            start[low:high] = False
            start[low] = True
        cuts = np.append(at[start[:-4]], len(data))
        return cuts[:-1], cuts[1:]

    @staticmethod
    def _cut_endings(points: np.ndarray, begins: np.ndarray, start: np.ndarray) -> None:
        quotes = np.flatnonzero((points == 39) & start[:-4])
        after = np.append(points, [0] * 3)
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            same = np.ones(len(quotes), bool)
            for k, letter in enumerate(ending, 1):
                same &= (after[quotes + k] == ord(letter)) & ~begins[quotes + k]
            start[quotes[same] + 1] = False
            start[quotes[same] + len(ending) + 1] = True

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> "Encoded":
        """Encode texts given as bytes end to end; each distinct word is encoded once."""
        starts, ends = self.split(data, offsets)
        one, word = ta.distinct(ta.span_hashes(ta.prefix_sums(data), starts, ends))
        ids, counts = self.encode_words(data, starts[one], ends[one])
        return Encoded(ids, counts, word, np.searchsorted(starts, offsets))

    def decode(self, ids: Iterable[int]) -> str:
        """The text whose path carries these tokens; broken UTF-8 becomes the replacement character."""
        return b"".join([self.labels[i] for i in ids]).decode("utf-8", "replace")


class Encoded:
    """Texts as numbers of distinct words, with the token ids of each distinct word."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, word: np.ndarray, texts: np.ndarray):
        self.ids, self.counts, self.word, self.texts = ids, counts, word, texts
        self.before = np.cumsum(counts) - counts

    def lengths(self) -> np.ndarray:
        """Number of tokens of each text."""
        total = np.append(0, np.cumsum(self.counts[self.word]))
        return total[self.texts[1:]] - total[self.texts[:-1]]

    def token_ids(self) -> np.ndarray:
        """Token ids of all texts end to end."""
        return self.ids[ta.ragged(self.before[self.word], self.counts[self.word])]

    def per_word(self, render) -> np.ndarray:
        """An object array with ``render(ids)`` of each distinct word."""
        ids, ends = self.ids.tolist(), (self.before + self.counts).tolist()
        out, start = np.empty(len(ends), object), 0
        for k, end in enumerate(ends):
            out[k], start = render(ids[start:end]), end
        return out


@functools.lru_cache(maxsize=2)
def automaton(path: str) -> MergeAutomaton:
    """The compiled automaton of a file, kept for the life of the Python process."""
    return MergeAutomaton(path)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Token ids and decoded text of every document: ``key``, ``ids array<int>``, ``decoded``.

    A null or empty text has no ids and decodes to the empty string.  Rows that
    repeat are encoded each on its own; columns other than ``key`` and ``text``
    are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(tokenizer)
        for batch in ta.slices(batches):
            encoded = coder.encode(*ta.text_bytes(batch.column("text")))
            ids = encoded.token_ids()
            ends = np.append(0, np.cumsum(encoded.lengths()))
            texts = [coder.decode(ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())], ["key", "ids", "decoded"])

    chosen = docs.select(docs[key].alias("key"), docs["text"])
    kind = chosen.schema["key"].dataType.simpleString()
    return chosen.mapInArrow(run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digest of every document's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by
    commas) and ``decoded_sha256`` (UTF-8).  Null and empty texts have no ids:
    both digests are those of the empty string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = automaton(tokenizer)
        labels, decimals = coder.labels, [b"%d," % i for i in range(len(coder.labels))]
        for batch in ta.slices(batches, 2 * ta.SLICE_BYTES):
            encoded = coder.encode(*ta.text_bytes(batch.column("text")))
            numbers = encoded.per_word(lambda ids: b"".join([decimals[i] for i in ids]))
            arcs = encoded.per_word(lambda ids: b"".join([labels[i] for i in ids]))
            id_digests, text_digests = [], []
            for low, high in zip(encoded.texts[:-1], encoded.texts[1:]):
                words = encoded.word[low:high]
                id_digests.append(hashlib.sha256(b"".join(numbers[words].tolist())[:-1]).hexdigest())
                decoded = b"".join(arcs[words].tolist()).decode("utf-8", "replace")
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(encoded.lengths()), pa.array(id_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
