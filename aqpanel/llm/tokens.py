"""Token ids of many texts at once, for byte-level BPE vocabularies.

Byte-level BPE first splits a text into pieces (a word with the space before it, a number, a run of
punctuation, white space) and merges bytes within each. The split is done with numpy over all
characters of a block, and only pieces that a task has not met yet go to the tokenizer.
"""

from __future__ import annotations

import os
import sys
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa

from aqpanel.llm.words import _BASE, _WRAP, mix

LETTER, NUMBER, SPACE, OTHER, UNSEEN = range(5)
# Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
BLOCK_CHARS = 1 << 17
# Pieces are remembered in so many slots by their hash, until a task has encoded so many new ones.
SLOTS = 1 << 20
REMEMBERED = 1 << 20


class CharacterKinds:
    """The kind of each character, looked up once for every character that occurs."""

    def __init__(self):
        self.kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self.kinds[WHITE_SPACE] = SPACE

    def of(self, chars: np.ndarray) -> np.ndarray:
        found = self.kinds[chars]
        unseen = found == UNSEEN
        if unseen.any():
            for code in np.unique(chars[unseen]).tolist():
                self.kinds[code] = {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)
            found = self.kinds[chars]
        return found


def piece_starts(chars: np.ndarray, kinds: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces of several texts start; chars and kinds are of all characters in a row."""
    n = len(chars)
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    edge, last = first[:-1], first[1:]
    white = kinds == SPACE
    before, after = np.roll(white, 1), np.roll(white, -1)
    changed = np.roll(kinds, 1) != kinds
    # White space before other text gives its last character up: a plain space joins what follows.
    start = edge | np.where(white, ~before | (~after & ~last), np.where(before, np.roll(chars, 1) != 32, changed))
    quote = np.flatnonzero(start & (chars == 39) & ~last)
    quote = quote[kinds[quote + 1] == LETTER]
    if len(quote):
        stop = offsets[np.searchsorted(offsets, quote, side="right")]
        for tail in CONTRACTIONS:
            hit = quote + len(tail) < stop
            for k, c in enumerate(tail):
                hit &= chars[np.minimum(quote + 1 + k, n - 1)] == ord(c)
            at = quote[hit]
            start[at + 1] = False
            after_tail = at + 1 + len(tail)
            inside = after_tail < stop[hit]
            letters = after_tail[inside]
            start[letters[kinds[letters] != SPACE]] = True
    return np.flatnonzero(start)


class Encoder:
    """Token ids by a tokenizer file, the same as the tokenizer gives for each whole text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.kinds = CharacterKinds()
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self.slots, self.holds = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.int32)
        self.sizes, self.firsts = np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int64)
        self.ids, self.pieces, self.used = np.zeros(1 << 14, np.uint32), 0, 0

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> np.ndarray:
        """Encode new pieces and remember them; returns their numbers."""
        encoded = [e.ids for k in range(0, len(pieces), 4096) for e in self.tokenizer.encode_batch(pieces[k:k + 4096], add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum()))
        n = self.pieces
        while len(self.sizes) < n + len(keys):
            self.sizes, self.firsts = np.concatenate([self.sizes] * 2), np.concatenate([self.firsts] * 2)
        while len(self.ids) < self.used + len(flat):
            self.ids = np.concatenate([self.ids] * 2)
        numbers = np.arange(n, n + len(keys))
        self.sizes[numbers] = sizes
        self.firsts[numbers] = self.used + np.cumsum(sizes) - sizes
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.pieces += len(keys)
        # Of pieces with one slot the last stays; others are encoded again when they return.
        at = keys & np.uint64(SLOTS - 1)
        self.holds[at] = numbers
        self.slots[at] = keys[self.holds[at] - n]
        return numbers

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and each text's first position with the end at last."""
        joined = "".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        if not joined:
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        chars = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        while len(self.up) <= len(chars):
            size = len(self.up)
            self.up = np.concatenate([self.up, self.up * np.uint64(pow(_BASE, size, _WRAP))])
            self.down = np.concatenate([self.down, self.down * np.uint64(pow(_BASE, -size, _WRAP))])
        starts = piece_starts(chars, self.kinds.of(chars), offsets)
        ends = np.append(starts[1:], len(chars))
        sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(mix(chars.astype(np.uint64) + np.uint64(1)) * self.up[:len(chars)], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        if self.pieces > REMEMBERED:
            self._forget()
        at = hashes & np.uint64(SLOTS - 1)
        piece = self.holds[at].astype(np.int64)
        new = np.flatnonzero(self.slots[at] != hashes)
        if len(new):
            keys, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            a, b = starts[new[first]].tolist(), ends[new[first]].tolist()
            piece[new] = self._learn(keys, [joined[x:y] for x, y in zip(a, b)])[inverse]
        sizes = self.sizes[piece]
        total = np.zeros(len(sizes) + 1, np.int64)
        np.cumsum(sizes, out=total[1:])
        ids = self.ids[np.repeat(self.firsts[piece] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


def encoded_texts(encoder: Encoder, column: pa.Array):
    """The ids of each text in turn, encoding some texts at a time; a null counts as empty."""
    held, size = [], 0
    for k, text in enumerate(column, 1):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= BLOCK_CHARS or k == len(column):
            ids, at = encoder.encode(held)
            yield from (ids[a:b] for a, b in zip(at[:-1], at[1:]))
            held, size = [], 0
