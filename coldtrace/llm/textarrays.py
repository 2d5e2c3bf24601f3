"""Words of whole Arrow text columns as numpy arrays.

Texts are read from the Arrow buffers without making a Python string per
word.  A word is a run of bytes of a given class, so a class must treat all
bytes from 0x80 on alike for words to end between characters.  Words are
hashed to 64 bits by content; equal words have equal hashes everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_NGRAM = np.array([pow(0xD1342543DE82EF95, k + 1, 1 << 64) | 1 for k in range(16)], np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for bytes in any of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))
NOT_SPACE = ~WHITE_SPACE
LETTERS_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[0x41:0x5B] += np.uint64(32)
_AS_IS = np.arange(1, 257, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit changes every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, size: int, cache: dict[int, np.ndarray] = {}) -> np.ndarray:
    have = cache.get(base)
    if have is None or len(have) < size:
        steps = np.full(max(size, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        have = cache[base] = np.multiply.accumulate(steps)
    return have


@dataclass
class TextBlock:
    """Some rows of a text column: their bytes, and where each row's text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each row have a true flag."""
        return np.diff(np.searchsorted(np.flatnonzero(flags), self.offsets))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of runs of flagged bytes, and the first run of each row (one entry more than rows)."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        ends[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def words(self, word_bytes: np.ndarray, lower: bool = True) -> Words:
        """The words of the rows, hashed; ``lower`` reads A-Z as a-z."""
        starts, ends, row_words = self.runs(word_bytes[self.data])
        return Words(starts, ends, hash_spans(self.data, starts, ends, _LOWER if lower else _AS_IS), row_words)


@dataclass
class Words:
    """Spans and hashes of words in order; row ``i`` owns words ``row_words[i]`` to ``row_words[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_words: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``size`` words in a row, and where each row's begin (one entry more than rows)."""
        total = max(0, len(self.hashes) - size + 1)
        grams = np.zeros(total, np.uint64)
        for k in range(size):
            grams += self.hashes[k : k + total] * _NGRAM[k]
        counts = np.maximum(np.diff(self.row_words) - size + 1, 0)
        first = np.concatenate(([0], np.cumsum(counts)))
        keep = np.arange(first[-1]) + np.repeat(self.row_words[:-1] - first[:-1], counts)
        return mix(grams[keep]), first


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _AS_IS) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + BLOCK_BYTES, "right")))
        own, last = slice(done, upto), ends[upto - 1]
        weighted = np.zeros(last - begin + 1, np.uint64)
        np.multiply(values[data[begin:last]], _powers(_BASE, last - begin)[: last - begin], out=weighted[:-1])
        edges = np.empty(2 * (upto - done), np.int64)
        edges[0::2], edges[1::2] = starts[own] - begin, ends[own] - begin
        sums = np.add.reduceat(weighted, edges)[0::2]
        sums *= _powers(_BASE_INVERSE, last - begin)[edges[0::2]]
        hashes[own] = mix(sums + (ends[own] - starts[own]).astype(np.uint64) * np.uint64(_BASE_INVERSE))
        done = upto
    return hashes


def text_blocks(column: pa.Array) -> Iterator[TextBlock]:
    """The rows of a string column in blocks of about ``BLOCK_BYTES`` bytes; a null is an empty text."""
    column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    _, places, data = column.buffers()
    rows = len(column)
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + rows + 1] if rows else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield TextBlock(row, data[offsets[row] : offsets[upto]], offsets[row : upto + 1] - offsets[row])
        row = upto
