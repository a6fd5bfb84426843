"""Token counting by a finite-state transducer compiled from a byte-level BPE vocabulary.

A token sequence is the BPE encoding of a string exactly if every two
neighbours in it are, so the last token of each prefix follows from the last
tokens of shorter prefixes.  A state holds the tokens that are under way: for
each, its place in the vocabulary's trie, the token before it and the tokens
counted up to there, relative to the prefix read so far.  Each transition is
annotated with the change in the number of tokens.  States are determinised
as text reaches them and kept in one table, so counting a string is one table
look-up a byte, done for thousands of strings at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from marketlens.llm import byte_bpe
from marketlens.llm.pieces import SLICE_CHARS, slices

#: States kept in a worker's table (1.25 KB each); a full table is started anew.
MOST_STATES = 60_000
#: Pieces whose counts a worker keeps, so that the transducer runs on new ones only.
KEPT_COUNTS = 500_000
#: Between a Latin letter and a blank or line end there is always a cut between pieces.
SURE_CUT = re.compile(r"(?<=[A-Za-z])[ \n]")
#: Up to so many longer tokens are tried to find out that a token under way cannot end.
TRIED_TOKENS = 40
ROOT = 0
UNSET = -1


class CountingTransducer:
    """Counts the tokens of pieces without building the tokens."""

    def __init__(self, bpe: byte_bpe.ByteBpe):
        self._bpe = bpe
        letters = {char: byte for byte, char in byte_bpe.byte_alphabet().items()}
        self._next_node: dict[tuple[int, int], int] = {}
        self._token_at: dict[int, int] = {}
        self._bytes: dict[int, bytes] = {}
        added = set(bpe.tokenizer.get_added_tokens_decoder())
        for token, token_id in bpe.tokenizer.get_vocab(with_added_tokens=True).items():
            if token_id in added:
                continue
            self._bytes[token_id] = bytes(letters[char] for char in token)
            node = ROOT
            for byte in self._bytes[token_id]:
                node = self._next_node.setdefault((node, byte), len(self._next_node) + 1)
            self._token_at[node] = token_id
        self._below: dict[int, list[int]] = {}
        for token_id, token in self._bytes.items():
            node = ROOT
            for byte in token[:-1]:
                node = self._next_node[node, byte]
                self._below.setdefault(node, []).append(token_id)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._alive: dict[tuple[int, int], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = frozenset({(ROOT, UNSET, 0)})
        self._states = [start]
        self._index = {start: 0}
        self._next = np.full((1024, 256), UNSET, dtype=np.int32)
        self._emits = np.zeros((1024, 256), dtype=np.int8)

    def _neighbours(self, before: int, token: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        if before == UNSET:
            return True
        pair = (before, token)
        if pair not in self._pairs:
            if len(self._pairs) > 20 * MOST_STATES:
                self._pairs.clear()
            self._pairs[pair] = self._bpe.encode_bytes(self._bytes[before] + self._bytes[token]) == pair
        return self._pairs[pair]

    def _can_end(self, node: int, before: int) -> bool:
        """Whether some longer token through ``node`` may follow ``before``; if not, states need not hold it.

        Nodes with many longer tokens count as able, which costs no more than a few states.
        """
        longer = self._below.get(node)
        if longer is None or before == UNSET or len(longer) > TRIED_TOKENS:
            return longer is not None
        if (node, before) not in self._alive:
            if len(self._alive) > 20 * MOST_STATES:
                self._alive.clear()
            self._alive[node, before] = any(self._neighbours(before, token) for token in longer)
        return self._alive[node, before]

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition of ``state`` on ``byte``, and the state it leads to if that is new."""
        under_way, done = [], None
        for node, before, count in self._states[state]:
            node = self._next_node.get((node, byte))
            if node is None:
                continue
            if self._can_end(node, before):
                under_way.append((node, before, count))
            token = self._token_at.get(node)
            if token is not None and done is None and self._neighbours(before, token):
                done = (token, count + 1)
        token, emitted = done
        after = frozenset({(ROOT, token, 0), *((node, before, count - emitted) for node, before, count in under_way)})
        if after not in self._index:
            self._index[after] = len(self._states)
            self._states.append(after)
            if len(self._states) > len(self._next):
                self._next = np.concatenate([self._next, np.full_like(self._next, UNSET)])
                self._emits = np.concatenate([self._emits, np.zeros_like(self._emits)])
        self._next[state, byte] = self._index[after]
        self._emits[state, byte] = emitted

    def count(self, pieces: Sequence[bytes]) -> np.ndarray:
        """The number of tokens of each piece."""
        if len(self._states) > MOST_STATES:
            self._reset()
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        order = np.argsort(-lengths, kind="stable")
        raw = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        active = np.searchsorted(-lengths[order], -np.arange(1, (lengths.max() if len(lengths) else 0) + 1), side="right")
        state = np.zeros(len(pieces), dtype=np.int32)
        total = np.zeros(len(pieces), dtype=np.int64)
        for step, rows in enumerate(active.tolist()):
            byte = raw[begins[:rows] + step]
            here = state[:rows]
            after = self._next[here, byte]
            if (missing := after == UNSET).any():
                for key in np.unique(here[missing].astype(np.int64) * 256 + byte[missing]).tolist():
                    self._compile(key >> 8, key & 255)
                after = self._next[here, byte]
            total[:rows] += self._emits[here, byte]
            state[:rows] = after
        counts = np.empty(len(pieces), dtype=np.int64)
        counts[order] = total
        return counts


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk of text does to a count, whatever text stands around it.

    ``head`` runs up to the chunk's first sure cut and ``tail`` from its last
    one; they meet the neighbouring chunks.  ``count`` is that of the text in
    between.  A chunk without a sure cut is all head and has no tail.
    """

    head: str
    count: int = 0
    tail: str | None = None


class TokenCounter:
    """Counts the tokens of texts, long ones in chunks."""

    def __init__(self, path: str, chunk_chars: int = SLICE_CHARS):
        self._bpe = byte_bpe.load(path)
        self._transducer = CountingTransducer(self._bpe)
        self._chunk_chars = chunk_chars
        self._counts: dict[bytes, int] = {}

    def _count_run(self, texts: list[str]) -> np.ndarray:
        split = self._bpe.splitter.split(texts)
        if len(self._counts) > KEPT_COUNTS:
            self._counts.clear()
        new = [piece for piece in split.distinct if piece not in self._counts]
        self._counts.update(zip(new, self._transducer.count(new).tolist(), strict=True))
        counts = np.fromiter(map(self._counts.__getitem__, split.distinct), dtype=np.int64, count=len(split.distinct))
        ends = np.concatenate([[0], np.cumsum(counts[split.which])])
        return np.diff(ends[np.concatenate([[0], np.cumsum(split.per_text)])])

    def chunk_map(self, chunk: str) -> ChunkMap:
        cuts = [match.start() for match in SURE_CUT.finditer(chunk)]
        if not cuts:
            return ChunkMap(chunk)
        return ChunkMap(chunk[: cuts[0]], int(self._count_run([chunk[cuts[0] : cuts[-1]]])[0]), chunk[cuts[-1] :])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks together; composition is associative."""
        if left.tail is None:
            return ChunkMap(left.head + right.head, right.count, right.tail)
        if right.tail is None:
            return ChunkMap(left.head, left.count, left.tail + right.head)
        return ChunkMap(left.head, left.count + int(self._count_run([left.tail + right.head])[0]) + right.count, right.tail)

    def count_long(self, text: str) -> int:
        """Tokens of one text from its chunks' maps, composed pairwise until one is left."""
        maps = [self.chunk_map(text[at : at + self._chunk_chars]) for at in range(0, len(text), self._chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[at : at + 2]) if at + 1 < len(maps) else maps[at] for at in range(0, len(maps), 2)]
        return maps[0].count + int(self._count_run([maps[0].head, maps[0].tail or ""]).sum())

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text, as the tokenizers library gives it."""
        counts = np.zeros(len(texts), dtype=np.int64)
        plain = []
        for at, text in enumerate(texts):
            if self._bpe.has_marker(text):
                counts[at] = len(self._bpe.whole(text))
            elif len(text) > self._chunk_chars:
                counts[at] = self.count_long(text)
            else:
                plain.append(at)
        for begin, end in slices([texts[at] for at in plain]):
            rows = plain[begin:end]
            counts[rows] = self._count_run([texts[at] for at in rows])
        return counts


@lru_cache(maxsize=1)
def load(path: str) -> TokenCounter:
    """The compiled counter of a tokenizer file; a worker keeps it for later tasks."""
    return TokenCounter(path)
