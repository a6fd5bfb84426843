"""Splitting text into the pieces that a byte-level BPE tokenizer encodes one by one.

A byte-level BPE vocabulary never joins bytes across pieces, so a text's
tokens are those of its pieces in order.  The split runs over whole arrays of
characters; which character is a letter, digit or white space is asked of the
tokenizer itself, once per character, so both always agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
#: Characters of text that are split at once; it bounds a task's arrays.
SLICE_CHARS = 1_000_000
#: Pieces of up to this many bytes are compared as two 8-byte words.
PACKED_BYTES = 16
#: Odd multipliers that spread the two words of a piece over 64 bits.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def slices(texts: list[str], size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts with about ``size`` characters each; every text is in one range."""
    begin, held = 0, 0
    for at, text in enumerate(texts):
        if at > begin and held + len(text) > size:
            yield begin, at
            begin, held = at, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


@dataclass
class Pieces:
    """The pieces of a run of texts: the distinct ones, and for each piece in order which one it is."""

    distinct: list[bytes]
    which: np.ndarray
    per_text: np.ndarray


@dataclass
class Spans:
    """Pieces as places in the bytes of a run of texts, which end with padding."""

    raw: bytes
    begins: np.ndarray
    lengths: np.ndarray
    per_text: np.ndarray

    def cut(self, rows: np.ndarray) -> list[bytes]:
        """The bytes of some of the pieces."""
        return [self.raw[begin:end] for begin, end in zip(self.begins[rows].tolist(), (self.begins + self.lengths)[rows].tolist(), strict=True)]


class PieceSplitter:
    """Splits texts exactly as the pre-tokenizer of a byte-level BPE tokenizer does."""

    def __init__(self, tokenizer: Tokenizer):
        self._ask = tokenizer.pre_tokenizer.pre_tokenize_str
        self._kinds = np.full(0x110000, UNKNOWN, dtype=np.uint8)

    def _learn(self, points: np.ndarray) -> None:
        for point in np.unique(points):
            char = chr(point)
            joined = (kind for kind, before in ((LETTER, "a"), (NUMBER, "1"), (OTHER, ".")) if len(self._ask(before + char)) == 1)
            self._kinds[point] = next(joined, SPACE)

    def cuts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """True where a piece begins; ``first`` is true at the first character of each text."""
        kind = self._kinds[points]
        if (unknown := kind == UNKNOWN).any():
            self._learn(points[unknown])
            kind = self._kinds[points]
        cut = first.copy()
        cut[1:] |= kind[1:] != kind[:-1]
        # The last white space before a word stands alone, or joins the word if it is a blank.
        last = np.zeros_like(cut)
        last[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:]
        cut |= last
        cut[1:] &= ~(last[:-1] & (points[:-1] == ord(" ")))
        self._contractions(points, first, kind, cut)
        return cut

    @staticmethod
    def _contractions(points: np.ndarray, first: np.ndarray, kind: np.ndarray, cut: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll are pieces of their own where a piece begins with the apostrophe."""
        single = {ord(c) for c in "stmd"}
        double = {(ord(a), ord(b)) for a, b in ("re", "ve", "ll")}
        starts = np.flatnonzero((points[:-1] == ord("'")) & cut[:-1] & cut[1:] & ~first[1:] & (kind[1:] == LETTER))
        for at in starts:
            one = int(points[at + 1])
            two = int(points[at + 2]) if at + 2 < len(points) and not first[at + 2] else -1
            length = 2 if one in single else 3 if (one, two) in double else 0
            if length:
                cut[at + 1] = False
                if at + length < len(points):
                    cut[at + length] = True

    def spans(self, texts: list[str]) -> Spans:
        """Where the pieces of ``texts`` lie in their joined UTF-8 bytes; an empty text has none."""
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        if not joined:
            return Spans(bytes(2 * PACKED_BYTES), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64))
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum(lengths)
        first = np.zeros(len(points), dtype=bool)
        first[(ends - lengths)[lengths > 0]] = True
        begins = np.flatnonzero(self.cuts(points, first))
        per_text = np.diff(np.searchsorted(begins, np.concatenate([[0], ends])))
        raw = joined.encode("utf-8")
        if len(raw) == len(points):
            offsets = np.append(begins, len(raw))
        else:
            widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            offsets = np.append((np.cumsum(widths) - widths)[begins], len(raw))
        return Spans(raw + bytes(2 * PACKED_BYTES), offsets[:-1], np.diff(offsets), per_text)

    def split(self, texts: list[str]) -> Pieces:
        """The pieces of ``texts``; an empty text has none."""
        spans = self.spans(texts)
        return Pieces(*distinct_spans(spans), spans.per_text)


def packed_words(spans: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Of each piece: its first two 8-byte words and its length, and these three mixed into one word."""
    words = np.ndarray(shape=(len(spans.raw) - PACKED_BYTES,), dtype="<u8", buffer=spans.raw, strides=(1,))
    masks = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
    low = words[spans.begins] & masks[np.minimum(spans.lengths, 8)]
    high = words[spans.begins + 8] & masks[np.clip(spans.lengths - 8, 0, 8)]
    length = spans.lengths.astype(np.uint64)
    mixed = low * SPREAD[0]
    return np.stack([low, high, length]), (mixed ^ (mixed >> np.uint64(29)) ^ high) * SPREAD[1] + length * SPREAD[2]


def distinct_spans(spans: Spans) -> tuple[list[bytes], np.ndarray]:
    """The distinct byte strings among the pieces, and which of them each piece is."""
    words, mixed = packed_words(spans)
    which, uniques = pd.factorize(mixed)
    sample = np.empty(len(uniques), dtype=np.int64)
    sample[which[::-1]] = np.arange(len(which))[::-1]
    # Long pieces, and short ones whose mixed words collide, are told apart by their bytes.
    apart = (spans.lengths > PACKED_BYTES) | (words != words[:, sample[which]]).any(axis=0)
    distinct = spans.cut(sample)
    known: dict[bytes, int] = {}
    at = np.flatnonzero(apart)
    for row, piece in zip(at.tolist(), spans.cut(at), strict=True):
        if piece not in known:
            known[piece] = len(distinct)
            distinct.append(piece)
        which[row] = known[piece]
    return distinct, which
