"""Token counts of documents, for budgets and context limits."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm import counting_transducer


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text", keep: Sequence[str] = (), load: Callable = counting_transducer.load) -> DataFrame:
    """Rows (id, the columns in ``keep``, n_bytes, n_tokens) with the UTF-8 size and the token count of every text.

    Counts are those of the tokenizers library for the byte-level BPE file at
    ``tokenizer_path``, without added begin or end tokens.  Null and empty
    texts have no bytes and no tokens; repeated rows are counted each.
    ``load`` gives what counts a list of texts, by default the transducer;
    ``byte_bpe.load`` counts the same by encoding.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load(tokenizer_path)
        for batch in batches:
            tokens = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(tokens, pa.int64())], names=[*names, "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), *keep, F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    names = rows.columns[:-1]
    schema = StructType([*rows.schema.fields[:-1], StructField("n_tokens", LongType())])
    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_column)
