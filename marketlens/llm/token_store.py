"""Corpora as token-id files: Parquet with one row a document and its ids as a list column.

Ids are dictionary-encoded (two bytes or less an id before compression), the
other integers delta-encoded.  Rows lie in ascending document order, row
groups have a set size and pages carry an index, so a reader that wants some
documents, or only the counts, skips the other pages and columns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe

#: Bytes of a row group and of a page in the token files.
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Documents that are encoded or summed at once.
ROWS_AT_ONCE = 256


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text and write the ids below ``path``, which must not exist yet.

    Every document ends with ``end_id``; null and empty texts are that id
    alone.  Repeated documents are written each.  A file row holds doc_id,
    part (its place among the sorted parts), part_start (ids of the part before
    it), n_tokens and tokens.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe.load(tokenizer_path)
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                ids, counts = bpe.encode(rows.column("text").to_pylist())
                ends = np.cumsum(counts)
                ids, counts = np.insert(ids, ends, end_id), counts + 1
                bounds = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(counts), part, dtype=np.int32)), pa.array(bounds[:-1] + written), pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )
                written += int(bounds[-1])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    tokens = rows.mapInArrow(encode, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>")
    settings = {"parquet.block.size": ROW_GROUP_BYTES, "parquet.page.size": PAGE_BYTES, "parquet.enable.dictionary": "true", "parquet.writer.version": "v2", "compression": "zstd"}
    tokens.write.options(**{key: str(value) for key, value in settings.items()}).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, tokens) of token files; ``start`` counts the ids of all documents before.

    Columns that are not selected are not read.
    """
    rows = spark.read.parquet(path)
    # One row a part: as many as the write had tasks.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("held")).select("part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ids_crc32, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            bounds = lists.offsets.to_numpy()
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False))
            sums = [zlib.crc32(ids[begin:end]) for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "tokens").mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
