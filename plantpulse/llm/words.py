"""Hashes of words, word windows and lines for whole Arrow batches of texts.

A word is a run of characters other than blank, tab, newline, vertical tab,
form feed and carriage return. Everything works on the texts' UTF-8 bytes with
numpy, a few megabytes at a time, so a very long text costs memory in
proportion to itself only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_WORD_BYTE_VALUES = np.where(_IS_BLANK, np.uint64(0), _BYTE_VALUES)
_FOLDED_BYTE_VALUES = _WORD_BYTE_VALUES.copy()
_FOLDED_BYTE_VALUES[ord("A"):ord("Z") + 1] = _WORD_BYTE_VALUES[ord("a"):ord("z") + 1]
_NEWLINE = 0x0A

_powers = {_BASE: np.ones(1, dtype=np.uint64), _BASE_INVERSE: np.ones(1, dtype=np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each input bit affects all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class TextBytes:
    """UTF-8 bytes of an array of texts, nulls as empty texts; text ``i``
    covers ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        self.data = raw[ends[0]:ends[-1]]
        self.offsets = ends - ends[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """Per text, the number of its bytes that are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])

    def is_word_byte(self) -> np.ndarray:
        return ~_IS_BLANK[self.data]

    def _hash(self, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Polynomial hashes of the stretches that begin at ``starts``."""
        if not len(starts):
            return np.zeros(0, dtype=np.uint64)
        terms = values[self.data[starts[0]:]] * _power_table(_BASE, len(self.data) - starts[0])
        own = starts - starts[0]
        return mix(np.add.reduceat(terms, own) * _power_table(_BASE_INVERSE, own[-1] + 1)[own])

    def word_starts(self) -> np.ndarray:
        """Byte positions of all words."""
        inside = self.is_word_byte()
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        firsts = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[firsts] = inside[firsts]
        return np.flatnonzero(begins)

    def words(self, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order; text ``i`` has those from
        ``offsets[i]`` up to ``offsets[i + 1]``."""
        starts = self.word_starts()
        values = _FOLDED_BYTE_VALUES if fold_case else _WORD_BYTE_VALUES
        return self._hash(starts, values), np.searchsorted(starts, self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the lines that hold a word, and the text of each. Lines are
        the pieces between newlines; blanks count when lines are compared."""
        begins = np.zeros(len(self.data), dtype=bool)
        begins[1:] = self.data[:-1] == _NEWLINE
        begins[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        has_word = np.logical_or.reduceat(self.is_word_byte(), starts)
        values = _BYTE_VALUES.copy()
        values[_NEWLINE] = 0
        text = np.searchsorted(self.offsets, starts, side="right") - 1
        return self._hash(starts, values)[has_word], text[has_word]


def run_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words that begin at ``first`` and end at the next one."""
    if not len(first):
        return np.zeros(0, dtype=np.uint64)
    return mix(np.add.reduceat(words * _power_table(_BASE, len(words)), first) * _power_table(_BASE_INVERSE, len(words))[first])


def windows(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of
    each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * _BASE % 2**64
        total += words[k:k + n] * np.uint64(factor)
    whole = np.ones(n, dtype=bool)
    for k in range(1, size):
        cut = offsets[1:-1] - k
        whole[cut[(cut >= 0) & (cut < n)]] = False
    first = np.flatnonzero(whole)
    return mix(total[first]), first


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts take about ``size`` bytes together; a
    longer text is a slice by itself."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(length) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        yield batch.slice(start, end - start)
