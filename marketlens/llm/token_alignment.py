"""How the tokens of two tokenizers correspond: groups of both that cover the same bytes, and links between token ids.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, a group ends, and these two tokens are linked.  How often two ids are
linked in the whole corpus tells which id of one vocabulary stands best for an
id of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm import byte_bpe
from marketlens.llm.piece_table import PieceTable
from marketlens.llm.pieces import PACKED_BYTES, Spans, slices
from marketlens.session import checkpoint_root

#: Texts whose tokens a task holds at once.
TEXTS_AT_ONCE = 256
#: Token ids of known words that a worker keeps before it starts anew; a word's bytes are a few times as many.
KEPT_IDS = 2_000_000
#: Up to so many distinct id pairs are sent to every executor; beyond, Spark shuffles.
#: One linked token's bytes end with the other's, so the vocabularies bound them, not the corpus.
MOST_SENT_PAIRS = 2_000_000
ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a_ids array<int>, b_ids array<int>"


class PieceModel:
    """A sentencepiece model that encodes each distinct word once.

    A word is a run of blanks with what follows up to the next blank.  No token
    may go on past the end of a word, so a text's tokens are those of its words.
    """

    def __init__(self, path: str):
        self.processor = SentencePieceProcessor(model_file=path)
        self.token_bytes = [self._bytes(token) for token in range(self.processor.vocab_size())]
        if any(b" " in piece.lstrip(b" ") for piece in self.token_bytes):
            raise ValueError(f"{path} has tokens that span words")
        self.widths = np.array(list(map(len, self.token_bytes)), dtype=np.int64)
        #: What a blank at the end of a text becomes.
        self._blank = self.processor.encode("a ")[len(self.processor.encode("a")) :]
        self._known = PieceTable(self._encode_words)

    def _bytes(self, token: int) -> bytes:
        piece = self.processor.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(token) else piece.replace("▁", " ").encode()

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Token ids of words, whose first blank the model adds; none for a word that the model changes."""
        found = self.processor.encode([word[1:].decode() for word in words], num_threads=1)
        found = [self._blank if word == b" " else ids for ids, word in zip(found, words, strict=True)]
        return [ids if b"".join(map(self.token_bytes.__getitem__, ids)) == word else [] for ids, word in zip(found, words, strict=True)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` in one array, and the number of each text's ids.

        Empty texts have none, nor have those whose tokens spell anything but a blank and the text.
        """
        streams, counts = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for begin, end in slices(texts):
            spans = word_spans(texts[begin:end])
            entries = self._known.entries(spans)
            changed = np.concatenate([[0], np.cumsum(self._known.sizes[entries] == 0)])
            ends = np.cumsum(spans.per_text)
            kept = changed[ends] == changed[ends - spans.per_text]
            entries = entries[np.repeat(kept, spans.per_text)]
            lengths = self._known.sizes[entries]
            ids_before = np.concatenate([[0], np.cumsum(lengths)])
            streams.append(self._known.ids[np.repeat(self._known.starts[entries] - ids_before[:-1], lengths) + np.arange(ids_before[-1])])
            counts.append(np.diff(ids_before[np.concatenate([[0], np.cumsum(spans.per_text * kept)])]))
            if len(self._known.ids) > KEPT_IDS:
                self._known = PieceTable(self._encode_words)
        return np.concatenate(streams), np.concatenate(counts)


def word_spans(texts: list[str]) -> Spans:
    """The words of ``texts`` as places in their joined bytes, each text with a blank before it; empty texts have none."""
    parts = [f" {text}".encode() if text else b"" for text in texts]
    joined = b"".join(parts)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    ends = np.cumsum(lengths)
    cut = np.frombuffer(joined, dtype=np.uint8) == ord(" ")
    cut[1:] &= ~cut[:-1]
    cut[(ends - lengths)[lengths > 0]] = True
    begins = np.flatnonzero(cut)
    per_text = np.diff(np.searchsorted(begins, np.concatenate([[0], ends])))
    return Spans(joined + bytes(2 * PACKED_BYTES), begins, np.diff(np.append(begins, len(joined))), per_text)


@lru_cache(maxsize=1)
def load_pieces(path: str) -> PieceModel:
    """The model of a file; a worker keeps it for later tasks."""
    return PieceModel(path)


@lru_cache(maxsize=1)
def token_names(a_size: int, b_size: int) -> np.ndarray:
    """How ids are written, two names each: A's within a group and at its end, then B's; padded with zero bytes."""
    return np.array([b"%d%s" % (token, sign) for size, signs in ((a_size, (b",", b"|")), (b_size, (b",", b";"))) for token in range(size) for sign in signs])


def common_cuts(a_ends: Sequence[int], b_ends: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where both token lists are to be cut so that their slices cover the same bytes; the ends ascend strictly."""
    a_at, b_at = dict(zip(a_ends, count(1))), dict(zip(b_ends, count(1)))
    common = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), dtype=np.int64, count=len(common)) for at in (a_at, b_at))


def group_text(a: np.ndarray, a_cuts: np.ndarray, b: np.ndarray, b_cuts: np.ndarray, a_size: int, b_size: int) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``: the slices of both id lists in turn; the sizes are those of the vocabularies."""
    a_names, b_names = 2 * a.astype(np.int64), 2 * (b.astype(np.int64) + a_size)
    a_names[a_cuts - 1] += 1
    b_names[b_cuts - 1] += 1
    written = np.empty(len(a) + len(b), dtype=np.int64)
    # Before a slice of A stand B's earlier slices, before one of B all of A's up to its own.
    written[np.arange(len(a)) + np.repeat(np.append(0, b_cuts[:-1]), np.diff(a_cuts, prepend=0))] = a_names
    written[np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))] = b_names
    return token_names(a_size, b_size)[written].tobytes().replace(b"\0", b"")[:-1]


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Rows (row, doc_id, n_a, n_b, n_groups, groups_sha256, a_ids, b_ids): each text's groups and its linked ids.

    A is the byte-level BPE file at ``byte_path``, B the sentencepiece model at
    ``piece_path``; both read the text with a blank before it, and the strings
    of special tokens as plain text.  The ids at one place of ``a_ids`` and
    ``b_ids`` are linked.  Null and empty texts, and those that B's
    normalisation changes, have no tokens, no links and an empty digest.
    Repeated documents have a row each, told apart by ``row``.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, model = byte_bpe.load(byte_path), load_pieces(piece_path)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.slice(begin, TEXTS_AT_ONCE)
                part = texts.column("text").to_pylist()
                b_ids, b_counts = model.encode(part)
                a_ids, a_counts = bpe.encode([f" {text}" if held else "" for text, held in zip(part, b_counts, strict=True)], plain=True)
                digests, cuts = [], [[np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]]
                a_at, b_at = np.cumsum(a_counts) - a_counts, np.cumsum(b_counts) - b_counts
                for a_begin, a_held, b_begin, b_held in zip(*(column.tolist() for column in (a_at, a_counts, b_at, b_counts)), strict=True):
                    a, b = a_ids[a_begin : a_begin + a_held], b_ids[b_begin : b_begin + b_held]
                    a_cuts, b_cuts = common_cuts(np.cumsum(bpe.widths[a]).tolist(), np.cumsum(model.widths[b]).tolist())
                    text = group_text(a, a_cuts, b, b_cuts, len(bpe.widths), len(model.widths)) if a_held else b""
                    digests.append(hashlib.sha256(text).hexdigest() if a_held else "")
                    cuts[0].append(a_begin + a_cuts)
                    cuts[1].append(b_begin + b_cuts)
                groups = np.fromiter(map(len, cuts[0][1:]), dtype=np.int64, count=len(part))
                bounds = pa.array(np.append(0, np.cumsum(groups)), pa.int32())
                links = [pa.ListArray.from_arrays(bounds, pa.array(ids[np.concatenate(ends) - 1], pa.int32())) for ids, ends in zip((a_ids, b_ids), cuts, strict=True)]
                columns = [texts.column("row"), texts.column("doc_id"), *map(pa.array, (a_counts, b_counts, groups, digests)), *links]
                yield pa.RecordBatch.from_arrays(columns, names=[entry.split()[0] for entry in ALIGNED.split(", ")])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(align, ALIGNED)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Replace ``a_ids`` and ``b_ids`` by n_links, n_best and count_sum, weighed by the whole corpus.

    A pair of ids counts as often as it is linked anywhere in ``aligned``,
    which should be a stored table.  ``n_best`` are the text's links whose pair
    counts most among all pairs of its B id, ties included; ``count_sum`` adds
    up the counts of the text's links.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("a_ids", "b_ids")))
    counted = links.groupBy("a_ids", "b_ids").agg(F.count("*").alias("held"))
    most = counted.groupBy("b_ids").agg(F.max("held").alias("most"))
    pairs = counted.join(most, "b_ids").select("a_ids", "b_ids", "held", (F.col("held") == F.col("most")).cast("long").alias("best")).checkpoint()
    sent = F.broadcast(pairs) if pairs.count() <= MOST_SENT_PAIRS else pairs
    sums = links.join(sent, ["a_ids", "b_ids"]).groupBy("row").agg(F.sum("best").alias("n_best"), F.sum("held").alias("count_sum"))
    weighed = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")]
    texts = aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", F.size("a_ids").cast("long").alias("n_links"), "groups_sha256")
    return texts.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *weighed, "groups_sha256")


def compare_tokenizers(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align all texts, store the links below the checkpoint folder and weigh them: one row a document."""
    path = f"{checkpoint_root(docs.sparkSession)}/alignment-{uuid4().hex}"
    align_tokens(docs, byte_path, piece_path).write.parquet(path)
    return weigh_links(docs.sparkSession.read.parquet(path))
