"""A byte-level BPE tokenizer file, loaded once per Python worker, and the encoding of whole columns with it."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.piece_table import PieceTable
from marketlens.llm.pieces import PieceSplitter, Spans, slices

def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level BPE vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = (byte for byte in range(256) if byte not in visible)
    return {byte: chr(byte) for byte in visible} | {byte: chr(0x100 + n) for n, byte in enumerate(hidden)}


class ByteBpe:
    """Encodes texts with the tokenizers library, each distinct piece once.

    Texts that hold an added token such as an end marker go through the
    library whole, which finds such strings before it splits; with ``plain``
    these strings are text like any other.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.splitter = PieceSplitter(self.tokenizer)
        self.markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._letters = byte_alphabet()
        self._known = PieceTable(self.encode_pieces)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes of each token id; vocabulary entries have one character a byte.
        self.widths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))

    def has_marker(self, text: str) -> bool:
        return any(marker in text for marker in self.markers)

    def whole(self, text: str) -> list[int]:
        """Token ids of one text as the library gives them."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_bytes(self, piece: bytes) -> tuple[int, ...]:
        """Token ids that the library's merge model gives for the bytes of one piece."""
        return tuple(self.encode_pieces([piece])[0])

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids that the library's merge model gives for the bytes of each piece."""
        letters, tokenize = b"".join(pieces).decode("latin-1").translate(self._letters), self.tokenizer.model.tokenize
        ends = list(accumulate(map(len, pieces)))
        return [[token.id for token in tokenize(letters[begin:end])] for begin, end in zip([0, *ends], ends)]

    def _runs(self, texts: list[str], plain: bool) -> Iterator[tuple[np.ndarray, Spans, dict[int, list[int]]]]:
        """Bounded runs of ``texts``: the table entry of each piece, the pieces, and the ids of texts with markers."""
        for begin, end in slices(texts):
            part = texts[begin:end]
            marked = {} if plain else {at: self.whole(text) for at, text in enumerate(part) if self.has_marker(text)}
            spans = self.splitter.spans(["" if at in marked else text for at, text in enumerate(part)])
            yield self._known.entries(spans), spans, marked

    def _bounds(self, lengths: np.ndarray, spans: Spans) -> np.ndarray:
        """Where each text begins and ends among the ids of a run."""
        return np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(spans.per_text)])]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of token ids of each text."""
        counts = [np.zeros(0, dtype=np.int64)]
        for entries, spans, marked in self._runs(texts, plain=False):
            counts.append(np.diff(self._bounds(self._known.sizes[entries], spans)))
            for at, ids in marked.items():
                counts[-1][at] = len(ids)
        return np.concatenate(counts)

    def encode(self, texts: list[str], plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` in one array, and the number of each text's ids."""
        ids, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for entries, spans, marked in self._runs(texts, plain):
            lengths = self._known.sizes[entries]
            bounds = self._bounds(lengths, spans)
            shift = self._known.starts[entries] - (np.cumsum(lengths) - lengths)
            stream = self._known.ids[np.repeat(shift, lengths) + np.arange(bounds[-1])]
            sizes = np.diff(bounds)
            if marked:
                parts = np.split(stream, bounds[1:-1])
                parts = [np.array(marked[at], dtype=np.int32) if at in marked else own for at, own in enumerate(parts)]
                stream, sizes = np.concatenate(parts), np.array(list(map(len, parts)))
            ids.append(stream)
            counts.append(sizes)
        return np.concatenate(ids), np.concatenate(counts)


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of a file; a worker loads it once and keeps what it learns for later tasks."""
    return ByteBpe(path)
