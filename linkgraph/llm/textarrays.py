"""Texts of an Arrow batch as flat byte arrays: words and hashes without a Python loop per word.

Every operator that reads whole texts works on slices of a few megabytes, so
its memory does not depend on the partition size; only a single text longer
than a slice is held on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: The ASCII white-space bytes that separate words: space and 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes with A-Z turned into a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches with a ``text`` column so that each holds about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as UTF-8 bytes, and where each begins (one more entry: the end). Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    factors = np.full(n, base % (1 << 64), np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


#: Any power of the hash base, or of its inverse, is the product of one of these and a power of ``base ** _STEP``.
_STEP = 1 << 12
_LOW, _LOW_INVERSE = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which :func:`span_hashes` hashes any span in constant time."""
    sums = np.zeros(len(data) + 1, np.uint64)
    high = _powers(pow(_BASE, _STEP, 1 << 64), len(data) // _STEP + 1)
    # Eight bytes for each byte of text are enough: all steps work in place, block by block.
    for number, start in enumerate(range(0, len(data), _STEP)):
        block = sums[start + 1 : start + _STEP + 1]
        block[:] = data[start : start + _STEP]
        block += np.uint64(1)
        block *= _LOW[: len(block)]
        block *= high[number]
        block[:1] += sums[start]
        np.cumsum(block, out=block)
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes wherever they stand."""
    high = _powers(pow(_INVERSE, _STEP, 1 << 64), len(sums) // _STEP + 1)
    inverse = high[starts // _STEP] * _LOW_INVERSE[starts % _STEP]
    return mix((sums[ends] - sums[starts]) * inverse + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: runs of bytes other than ASCII white space."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SPACE[data]
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts] = last[cuts] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every span, one span after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an Arrow string column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[ragged(starts, lengths)]))
    )


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct value stands first, and for every entry the number of its distinct value."""
    codes, values = pd.factorize(hashes)
    first = np.zeros(len(values), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first, codes


class StringTable:
    """Hash table from byte strings to their place in a list, looked up for many strings at once."""

    BASE = np.uint64(_BASE)
    _SPREAD = 0xD6E8FEB86659FD93

    def __init__(self, strings: dict[bytes, int]):
        self.longest = max(map(len, strings), default=0)
        self._slots = np.full(1 << max(12, (16 * len(strings)).bit_length()), -1, np.int32)
        self._shift = np.uint64(64 - (len(self._slots).bit_length() - 1))
        self._hashes = np.zeros(max(strings.values(), default=0) + 1, np.uint64)
        for string, number in strings.items():
            value = 0
            for byte in string:
                value = (value * _BASE + byte + 1) % (1 << 64)
            self._hashes[number] = value * self._SPREAD % (1 << 64)
            self._place(number)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return hashes >> self._shift, (hashes >> np.uint64(8)) & np.uint64(len(self._slots) - 1)

    def _place(self, number: int) -> None:
        second = False
        for _ in range(500):
            slot = int(self._places(self._hashes[number])[second])
            number, self._slots[slot] = int(self._slots[slot]), number
            if number < 0:
                return
            second = slot == int(self._places(self._hashes[number])[0])
        raise ValueError("the string table has no room")

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of strings given by hashes built as ``hash * BASE + byte + 1``; -1 where there is none."""
        hashes = hashes * np.uint64(self._SPREAD)
        first, _ = self._places(hashes)
        number = self._slots[first]
        # A string is in its second slot only where another one holds its first.
        held = np.flatnonzero(number >= 0)
        miss = held[self._hashes[number[held]] != hashes[held]]
        again = self._slots[self._places(hashes[miss])[1]]
        number[miss] = np.where((again >= 0) & (self._hashes[again] == hashes[miss]), again, -1)
        return number


def order_by(values: np.ndarray, *groups: np.ndarray) -> np.ndarray:
    """The order by the last of ``groups``, then the ones before it, then ``values``; groups are not negative.

    Group numbers below 65536 are sorted as 16-bit integers, in linear time.
    """
    order = np.argsort(values)
    for group in groups:
        narrow = group.astype(np.uint16) if group.max(initial=0) <= 0xFFFF else group
        order = order[np.argsort(narrow[order], kind="stable")]
    return order


def by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers grouped by equal length, shortest first."""
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for low, high in zip(cuts[:-1], cuts[1:]):
        yield order[low:high]
