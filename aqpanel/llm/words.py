"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a longest run of characters other than the space and U+0009 to U+000D. All of these are
single bytes in UTF-8, so words are found without decoding. Spans get 64-bit polynomial hashes
from one prefix sum per block of texts, whatever the number or length of the spans.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that are split at a time: numbers made of them take 50 times as much memory.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits, so that low bits alone can serve as a hash."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Block:
    """Some whole texts: `first` is the row of the first one in its column.

    `offsets` has the byte position of every text's start and, last, the end; `starts` and `ends`
    are the words' byte positions, and words `firsts[i]` to `firsts[i + 1]` belong to text i.
    `sums` is the prefix sum that `TextReader.hashes` reads.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    sums: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def word_rows(self) -> np.ndarray:
        """The text (counted from 0 in this block) that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.firsts))


class TextReader:
    """Splits columns of texts into blocks of words; made once per task."""

    def __init__(self, lower: bool = False):
        codes = np.arange(256)
        self.space = (codes == 32) | ((codes >= 9) & (codes <= 13))
        self.fold = codes.astype(np.uint8)
        if lower:
            self.fold[65:91] += 32
        self.values = np.random.default_rng(7).integers(1, _WRAP, 256, dtype=np.uint64)
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def _powers(self, n: int) -> None:
        while len(self.up) <= n:
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, _WRAP))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, _WRAP))])

    def blocks(self, column: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES):
        """Blocks of at most `size` bytes where texts allow, each with at least one whole text. A null counts as empty."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("")
        if not len(column):
            return
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = column.buffers()[2]
        raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
            yield self._block(row, self.fold[raw[bounds[row]:bounds[stop]]], bounds[row:stop + 1] - bounds[row])
            row = stop

    def _block(self, first: int, data: np.ndarray, offsets: np.ndarray) -> Block:
        n = len(data)
        self._powers(n)
        inside = ~self.space[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        start, end = inside.copy(), inside.copy()
        if n:
            start[1:] &= ~inside[:-1] | edge[1:-1]
            end[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.up[:n], out=sums[1:])
        return Block(first, data, offsets, starts, ends, np.searchsorted(starts, offsets), sums)

    def hashes(self, block: Block, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per byte span; equal bytes give equal hashes wherever they stand."""
        return mix((block.sums[ends] - block.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def words(self, block: Block) -> np.ndarray:
        return self.hashes(block, block.starts, block.ends)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` neighbouring items, text borders not considered."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out = (out + hashes[k:k + n]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_sets(reader: TextReader, column: pa.Array, size: int):
    """For each text in turn: the sorted distinct hashes of its `size`-word shingles.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    for block in reader.blocks(column):
        hashes = reader.words(block)
        runs = windows(hashes, size)
        for a, b in zip(block.firsts[:-1], block.firsts[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            else:
                yield windows(hashes[a:b], b - a) if b > a else hashes[:0]
