"""Groups of documents with nearly the same words, by SuperMinHash signatures and exact checks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buckets import GROUP, buckets, deal
from marketlens.llm.components import connected_components
from marketlens.llm.superminhash import shingle_set, similar, sketch, word_hashes

#: Bands of a signature and slots of a band.  Two sets that share 80 % of their
#: union miss each other in every band once in 20 million times.
BANDS, ROWS = 32, 4
#: Each gives a band's bucket one leader, the node that comes first once its id is xor-ed with the mask.
LEADER_MASKS = (0, 0x5A5A5A5A5A5A5A5A, 0x33CC33CC33CC33CC, 0x7FFFFFFFFFFFFFFF)
#: Texts that are hashed at once.
TEXTS_AT_ONCE = 256


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Rows (doc_id, n_shingles, print, marks, bands): set size, fingerprint, short signature and band keys of every text."""

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                found = sketch(rows.column("text").to_pylist(), shingle_words, BANDS, ROWS)
                bands = pa.ListArray.from_arrays(pa.array(range(0, found.bands.size + 1, BANDS), pa.int32()), pa.array(found.bands.ravel()))
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.sizes), pa.array(found.prints, pa.binary()), pa.array(found.marks, pa.binary()), bands], names=["doc_id", "n_shingles", "print", "marks", "bands"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(sketches, "doc_id long, n_shingles long, print binary, marks binary, bands array<long>")


def verify_pairs(pairs: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those (a, b) of ``pairs`` whose documents' whole shingle sets share at least ``percent`` per cent of their union."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=256)
        def shingles(text: str):
            return shingle_set(word_hashes([text])[0], shingle_words)

        for batch in batches:
            texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
            linked = pa.array([similar(shingles(left), shingles(right), percent) for left, right in texts], pa.bool_())
            yield batch.select(["a", "b"]).filter(linked)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with_a = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, kept) that group near-duplicate documents.

    Two documents are linked when their sets of ``shingle_words`` consecutive
    words share at least ``percent`` per cent of their union; words are split
    at ASCII white space and A-Z count as a-z.  A text with fewer words is one
    shingle.  component_id is the least doc_id reachable over links, and kept
    marks that document.  Null and empty texts have no shingles and no links;
    rows with one doc_id count as one document, and a null doc_id links with
    nothing.

    Equal sets become one node before anything is paired.  In each band's
    bucket, every node is checked against a few leaders; nodes that then still
    share a bucket with another component are checked against that component's
    nodes there, so a group is not expanded into its pairs.
    """
    sketches = sketch_documents(docs, shingle_words).checkpoint()
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Equal sets have equal sketches, so any copy's will do.
    nodes = filled.groupBy("print").agg(F.min("doc_id").alias("node"), *(F.any_value(name).alias(name) for name in ("n_shingles", "marks", "bands")))
    places = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = places.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = places.join(shared, ["band", "key"]).checkpoint()
    leaders = members.groupBy("band", "key").agg(F.array_distinct(F.array(*(F.min(F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask) for mask in LEADER_MASKS))).alias("leaders"))
    led = members.join(leaders, ["band", "key"]).select("node", F.explode("leaders").alias("leader")).where("node != leader")
    pairs = led.select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct().checkpoint()
    links = verify_pairs(pairs, docs, shingle_words, percent).checkpoint()
    links = links.union(_links_between(members, nodes, links, docs, shingle_words, percent)).checkpoint()
    # A document whose rows hold several texts ties their sets together through its id.
    component = connected_components(links)
    of_print = nodes.select("print", "node").join(component, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    result = sketches.join(of_print.withColumnRenamed("print", "of_print"), F.col("print") == F.col("of_print"), "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", component_id.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _links_between(members: DataFrame, nodes: DataFrame, links: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes that share a bucket but lie in different components so far.

    Pairs are formed and checked within a task, so that only links leave it.
    Sizes and signatures rule most pairs out before their sets are compared:
    similar sets agree in so few slots once in 100 million times.
    """
    component = connected_components(links)
    placed = members.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.groupBy("band", "key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most").select("band", "key")
    slots, share = BANDS * ROWS, percent / 100
    agreeing = slots * share - 5.7 * (slots * share * (1 - share)) ** 0.5

    def compare(table: pa.Table) -> pa.Table:
        band, key, node, component, size, part = (table.column(name).to_numpy() for name in ("band", "key", "node", "component", "n_shingles", "part"))
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype=np.uint8).reshape(len(node), slots)
        keys = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(node), BANDS)
        texts = table.column("text")
        sets: dict[int, np.ndarray] = {}

        def shingles(row: int) -> np.ndarray:
            if node[row] not in sets:
                sets[node[row]] = shingle_set(word_hashes([texts[row].as_py()])[0], shingle_words)
            return sets[node[row]]

        found = []
        for rows in buckets(band, key, node):
            together = len(np.unique(part[rows])) == 1
            earlier = int(band[rows[0]])
            for at, row in enumerate(rows[:-1].tolist()):
                later = rows[at + 1 :]
                close = 100 * np.minimum(size[later], size[row]) >= percent * np.maximum(size[later], size[row])
                later = later[close & (component[later] != component[row]) & ((part[later] != part[row]) | together)]
                later = later[(marks[later] == marks[row]).sum(axis=1) >= agreeing]
                # A pair that an earlier band shows is compared there.
                later = later[~(keys[later, :earlier] == keys[row, :earlier]).any(axis=1)]
                found += [(node[row], node[other]) for other in later.tolist() if similar(shingles(row), shingles(other), percent)]
        a, b = np.array(found, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    left = placed.join(mixed, ["band", "key"]).checkpoint()
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(left.select("node").distinct(), "node").dropDuplicates(["node"])
    sketched = nodes.select("node", "n_shingles", "marks", "bands").join(texts, "node")
    return deal(left).join(sketched, "node").groupBy(*GROUP).applyInArrow(compare, "a long, b long")
