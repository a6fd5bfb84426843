"""Token ids of known pieces, looked up for whole arrays of pieces at a time.

A piece of up to 16 bytes is two 64-bit words and a length.  The table is open
addressing in NumPy arrays: one pass compares all pieces with their slots, the
next those that met another piece.  Longer pieces are rare and live in a
dictionary.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd

from marketlens.llm.pieces import PACKED_BYTES, Spans, packed_words

#: Pieces that a table holds before it is started anew (about 30 MB), and its slots.
KEPT_PIECES = 400_000
SLOT_BITS = 20
#: Long pieces that are kept.
KEPT_LONG = 20_000
EMPTY = -1


class PieceTable:
    """Maps pieces to entries; an entry is a range of token ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._slots = np.full(1 << SLOT_BITS, EMPTY, dtype=np.int32)
        self._words = np.zeros((3, 0), dtype=np.uint64)
        self._long: dict[bytes, int] = {}
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)

    def _add(self, pieces: list[bytes]) -> np.ndarray:
        """Encode ``pieces`` and append them as entries."""
        encoded = self._encode(pieces)
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        first, held = len(self.sizes), len(self.ids)
        self.ids = np.concatenate([self.ids, np.fromiter((token for ids in encoded for token in ids), dtype=np.int32, count=int(sizes.sum()))])
        self.starts = np.concatenate([self.starts, held + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self._words = np.concatenate([self._words, np.zeros((3, len(pieces)), dtype=np.uint64)], axis=1)
        return np.arange(first, first + len(pieces))

    def _find(self, words: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each piece's entry, or EMPTY and the free slot that it may take."""
        entry, free = np.full(len(slot), EMPTY, dtype=np.int64), slot.copy()
        rest = np.arange(len(slot))
        while len(rest):
            held = self._slots[free[rest]]
            same = (held != EMPTY) & (self._words[:, held] == words[:, rest]).all(axis=0) if self._words.size else np.zeros(len(rest), dtype=bool)
            entry[rest[same]] = held[same]
            rest = rest[~same & (held != EMPTY)]
            free[rest] = (free[rest] + 1) & ((1 << SLOT_BITS) - 1)
        return entry, free

    def _short(self, spans: Spans, words: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Entries of distinct pieces that fit into two words."""
        slot = (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        entry, free = self._find(words, slot)
        new = np.flatnonzero(entry == EMPTY)
        added = self._add(spans.cut(new))
        self._words[:, added] = words[:, new]
        entry[new] = added
        while len(new):
            # Of several pieces that want one free slot the last gets it; the others go on from there.
            self._slots[free[new]] = entry[new]
            new = new[self._slots[free[new]] != entry[new]]
            _, free[new] = self._find(words[:, new], free[new])
        return entry

    def entries(self, spans: Spans) -> np.ndarray:
        """The entry of every piece; they hold until the next call."""
        if len(self.sizes) > KEPT_PIECES or len(self._long) > KEPT_LONG:
            self._clear()
        found = np.zeros(len(spans.begins), dtype=np.int64)
        short = spans.lengths <= PACKED_BYTES
        few = Spans(spans.raw, spans.begins[short], spans.lengths[short], spans.per_text)
        words, mixed = packed_words(few)
        which, uniques = pd.factorize(mixed)
        sample = np.empty(len(uniques), dtype=np.int64)
        sample[which[::-1]] = np.arange(len(which))[::-1]
        entry = self._short(Spans(spans.raw, few.begins[sample], few.lengths[sample], spans.per_text), words[:, sample], uniques)[which]
        found[short] = entry
        # Pieces whose mixed words collide, and long ones, go by their bytes.
        apart = np.concatenate([np.flatnonzero(short)[(self._words[:, entry] != words).any(axis=0)], np.flatnonzero(~short)])
        pieces = spans.cut(apart)
        new = list({piece: None for piece in pieces if piece not in self._long})
        self._long.update(zip(new, self._add(new).tolist(), strict=True))
        found[apart] = [self._long[piece] for piece in pieces]
        return found
