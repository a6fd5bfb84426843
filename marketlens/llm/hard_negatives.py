"""Hard negatives: for anchors and their best positives, the differently labelled vectors that score almost as high.

Vectors become integers, so scores are exact.  Candidates are dealt into groups
that fit into a task; anchors visit every group in tiles, and a tile of anchors
times a tile of candidates is one matrix product by Strassen's recursion.  Each
product leaves at most a few best rows an anchor, which Spark merges.  A first
visit finds the positives, a second one the negatives within their windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Integer steps of one unit of a component.
SCALE = 256
#: Components beyond this would let products of long vectors exceed 64 bits.
LARGEST = float(1 << 18)
#: Integers of the candidates in a task, and rows of the tiles that are multiplied.
GROUP_INTEGERS = 4_000_000
ANCHOR_ROWS, CANDIDATE_ROWS = 256, 4096
#: Matrices with a shorter side are multiplied directly.
SMALLEST_SIDE = 32


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by seven products of their quarters; odd sides are padded with zeros.

    Additions may wrap around, as they do modulo 2**64: the result is exact if it fits into 64 bits.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALLEST_SIDE:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = multiply(a11 + a22, b11 + b22)
    p2 = multiply(a21 + a22, b11)
    p3 = multiply(a11, b12 - b22)
    p4 = multiply(a22, b21 - b11)
    p5 = multiply(a11 + a12, b22)
    p6 = multiply(a21 - a11, b11 + b12)
    p7 = multiply(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def integer_vectors(embeddings: DataFrame, label: Column) -> DataFrame:
    """Rows (vec_id, label, vector) with floor(256 x) of every component, in double precision.

    Rows without an id, a label or a vector, with an empty vector, or with a
    null, non-finite or very large component take no part.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    rows = embeddings.where(F.col("vec_id").isNotNull() & label.isNotNull() & (F.size("embedding") > 0) & usable)
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), label.cast("long").alias("label"), whole.alias("vector"))


def _matrix(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of rows sorted by id; of rows with one id the first counts."""
    table = pa.Table.from_batches(rows)
    ids, labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
    vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    first = np.concatenate([[True], ids[1:] != ids[:-1]])
    return ids[first], labels[first], vectors[first]


def _visit(vectors: DataFrame, anchors: DataFrame, groups: int, pick: Callable, schema: str) -> DataFrame:
    """Bring every anchor to every group of candidates and return what ``pick`` keeps of each tile of scores.

    ``pick`` takes the anchors' rows, the candidates' ids and labels, and the
    scores, and returns columns by the names of ``schema``.
    """
    names = [entry.split()[0] for entry in schema.split(", ")]
    carried = [name for name in anchors.columns if name not in ("vec_id", "label", "vector")]

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, place = None, None
        for batch in batches:
            keys = np.column_stack([batch.column(name).to_numpy() for name in ("width", "part", "is_anchor")])
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
                width, part, is_anchor = keys[begin].tolist()
                if place is None or place != (width, part):
                    held, place = [], (width, part)
                rows = batch.slice(begin, end - begin)
                if not is_anchor:
                    held.append(rows)
                    continue
                if isinstance(held, list):
                    held = _matrix(held) if held else None
                if held is None:
                    continue
                for at in range(0, rows.num_rows, ANCHOR_ROWS):
                    anchor = rows.slice(at, ANCHOR_ROWS)
                    left = anchor.column("vector").flatten().to_numpy().reshape(anchor.num_rows, -1)
                    for first in range(0, len(held[0]), CANDIDATE_ROWS):
                        ids, labels, right = (column[first : first + CANDIDATE_ROWS] for column in held)
                        found = pick(anchor, ids, labels, multiply(left, right.T))
                        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in found], names=names)

    part = F.pmod(F.xxhash64("vec_id"), F.lit(groups))
    empty = [F.lit(None).cast(anchors.schema[name].dataType).alias(name) for name in carried]
    candidates = vectors.select(part.alias("part"), F.lit(0).cast("long").alias("is_anchor"), "vec_id", "label", "vector", *empty)
    visitors = anchors.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("part"), F.lit(1).cast("long").alias("is_anchor"), "vec_id", "label", "vector", *carried)
    rows = candidates.unionByName(visitors).withColumn("width", F.size("vector").cast("long"))
    dealt = rows.repartitionById(groups, F.col("part").cast("int")).sortWithinPartitions("width", "part", "is_anchor", "vec_id", "label", "vector")
    return dealt.mapInArrow(tiles, schema)


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each row; ties go to the column on the left."""
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    most = min(most, scores.shape[1])
    bound = np.partition(ranked, scores.shape[1] - most, axis=1)[:, scores.shape[1] - most]
    rows, columns = np.nonzero(allowed & (ranked >= bound[:, None]))
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < most], columns[place < most]


def mine_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchor`` holds.

    ``vectors`` is as :func:`integer_vectors` returns it.  An anchor's
    positives are its best other rows of the same label; the negatives of each
    are the best rows of other labels whose score is within ``window`` percent
    of the positive's.  Higher scores come first, then smaller ids.  Only
    vectors of one length are compared.  Rows that repeat a vec_id count once,
    by the smallest label and vector.  Anchors without positives, and positives
    without negatives, have no rows.
    """
    vectors = vectors.checkpoint()
    size = vectors.agg(F.coalesce(F.sum(F.size("vector")), F.lit(0)).alias("integers")).first()["integers"]
    groups = max(1, -(-size // GROUP_INTEGERS), min(vectors.sparkSession.sparkContext.defaultParallelism, size // 100_000))
    anchors = vectors.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("own")).select("vec_id", "own.*").checkpoint()

    def same_label(rows, ids, labels, scores):
        own = rows.column("vec_id").to_numpy()
        allowed = (rows.column("label").to_numpy()[:, None] == labels) & (own[:, None] != ids)
        at, column = _best(scores, allowed, positives)
        return own[at], ids[column], scores[at, column]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = _visit(vectors, anchors, groups, same_label, "anchor_id long, positive_id long, positive_score long")
    chosen = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place").checkpoint()

    def in_window(rows, ids, labels, scores):
        other, own = rows.column("label").to_numpy()[:, None] != labels, rows.column("vec_id").to_numpy()
        found = [np.zeros((5, 0), dtype=np.int64)]
        lists = rows.column("chosen").to_pylist()
        for slot in range(max(map(len, lists))):
            # Anchors with fewer positives have an empty window here.
            has = np.array([slot < len(chosen) for chosen in lists])
            positive = np.array([chosen[slot]["positive_id"] if slot < len(chosen) else 0 for chosen in lists])
            score = np.array([chosen[slot]["positive_score"] if slot < len(chosen) else 0 for chosen in lists])
            low, high = -(-window[0] * score // 100), window[1] * score // 100
            allowed = other & has[:, None] & (scores >= low[:, None]) & (scores <= high[:, None])
            at, column = _best(scores, allowed, negatives)
            found.append(np.stack([own[at], positive[at], score[at], ids[column], scores[at, column]]))
        return np.concatenate(found, axis=1)

    # An anchor has at most ``positives`` of them.
    lists = chosen.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("positive_id", "positive_score"))).alias("chosen"))
    seeking = anchors.join(lists, anchors["vec_id"] == lists["anchor_id"]).drop("anchor_id")
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _visit(vectors, seeking, groups, in_window, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
