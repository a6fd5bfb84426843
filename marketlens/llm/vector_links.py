"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

The signs of a vector's coordinates after random rotations are its code.
Vectors whose codes agree in all bits of some band meet in a bucket.  There
the first rotation's code, with the stored factor that corrects for what the
signs lose, gives an unbiased estimate of the inner product and a bound on its
error; only pairs that may reach the threshold are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.buckets import GROUP, buckets, deal
from marketlens.llm.components import connected_components

#: Pairs at the threshold that share no band, as a share of all such pairs.
MISSED = 1e-4
#: Standard errors of an estimate within which the true inner product is taken to lie.
CONFIDENCE = 5.0
SEED = 11


def banding(vectors: int, threshold: float) -> tuple[int, int]:
    """Bands and bits a band: few strangers share a bucket, and few partners share none."""
    bits = min(max(8, math.ceil(math.log2(max(vectors, 2))) + 4), 60)
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log1p(-agree)), bits


@lru_cache(maxsize=4)
def rotations(size: int, bits: int) -> np.ndarray:
    """Random rotations side by side, with at least ``bits`` columns."""
    random = np.random.default_rng([SEED, size])
    return np.hstack([np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(math.ceil(bits / size))])


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
    # Scaled first, so that very large or small components do not overflow.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def band_keys(vectors: np.ndarray, bands: int, bits: int) -> np.ndarray:
    """The bits of each band as one integer, for every vector."""
    signs = (vectors @ rotations(vectors.shape[1], bands * bits)[:, : bands * bits] > 0).reshape(len(vectors), bands, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def linked(vectors: np.ndarray, others: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs have a cosine of at least ``threshold``; most are ruled out by their estimates."""
    size = vectors.shape[1]
    rotation = rotations(size, size)[:, :size]
    rotated = others @ rotation
    codes = np.where(rotated > 0, 1.0, -1.0) / math.sqrt(size)
    factors = (codes * rotated).sum(axis=1)
    estimates = (vectors @ rotation) @ codes.T / factors
    errors = np.sqrt((1 - np.minimum(factors, 1.0) ** 2) / max(size - 1, 1)) / factors
    links = np.zeros(estimates.shape, dtype=bool)
    left, right = np.nonzero(estimates + CONFIDENCE * errors >= threshold)
    for at in range(0, len(left), 100_000):
        i, j = left[at : at + 100_000], right[at : at + 100_000]
        links[i, j] = np.einsum("ij,ij->i", vectors[i], others[j]) >= threshold
    return links


def bucket_links(vectors: np.ndarray, keys: np.ndarray, parts: np.ndarray, held: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier band shows, and the first row of its group of linked vectors.

    ``keys`` are those of the earlier bands.  Where a bucket is dealt to
    several tasks, rows of one part meet in a task of their own.
    """
    counts, root = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    together = len(np.unique(parts)) == 1
    step = max(1, 4_000_000 // len(vectors))
    for begin in range(0, len(vectors), step):
        links = linked(vectors[begin : begin + step], vectors, threshold)
        for row in np.flatnonzero(links.sum(axis=1) > 0).tolist():
            at = begin + row
            partners = np.flatnonzero(links[row])
            partners = partners[(partners != at) & ((parts[partners] != parts[at]) | together)]
            if len(partners):
                new = ~(keys[partners] == keys[at]).any(axis=1)
                counts[at] += held[partners[new]].sum()
                joined = np.unique(np.append(root[partners], root[at]))
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
    return counts, root


def link_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) that group vectors with a cosine of at least ``threshold``.

    component_id is the least vec_id reachable over links and kept marks that
    vector.  Null, empty and zero vectors and those with a null or non-finite
    component link with nothing, nor do vectors of different lengths.  Equal
    vectors are compared once and count each.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    nodes = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("held")).checkpoint()
    bands, bits = banding(nodes.count(), threshold)

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, sizes = batch.column("embedding"), batch.column("size").to_numpy()
            for size in np.unique(sizes):
                chosen = pa.array(sizes == size)
                keys = band_keys(unit_vectors(lists.filter(chosen)), bands, bits)
                offsets = pa.array(range(0, keys.size + 1, bands), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column("node").filter(chosen), pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))], names=["node", "keys"])

    keyed = nodes.select("node", "embedding", F.size("embedding").alias("size")).mapInArrow(keys_of, "node long, keys array<long>")
    places = keyed.select("node", F.posexplode("keys").alias("band", "key"))
    shared = places.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    members = places.join(shared, ["band", "key"]).checkpoint()
    def compare(table: pa.Table) -> pa.Table:
        found = []
        sizes = table.column("size").to_numpy()
        names = [table.column(name).to_numpy() for name in ("band", "key", "node", "part", "held")]
        lists = table.column("embedding").combine_chunks()
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            units = unit_vectors(lists.take(pa.array(chosen)))
            band, key, node, part, held = (values[chosen] for values in names)
            for rows in buckets(band, key, node):
                near, earlier = units[rows], int(band[rows[0]])
                counts, root = bucket_links(near, band_keys(near, bands, bits)[:, :earlier], part[rows], held[rows], threshold)
                some = (counts > 0) | (root != np.arange(len(rows)))
                found.append(np.stack([node[rows], counts, node[rows][root]])[:, some])
        result = np.hstack(found) if found else np.zeros((3, 0), dtype=np.int64)
        return pa.table(dict(zip(("node", "links", "root"), result, strict=True)))

    meeting = deal(members).join(nodes.select("node", "held", "embedding", F.size("embedding").alias("size")), "node")
    links = meeting.groupBy(*GROUP).applyInArrow(compare, "node long, links long, root long").checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("component", "component_id")
    known = nodes.join(counts, "node", "left").join(component, "node", "left")
    known = known.select(F.col("embedding").alias("known"), F.coalesce("component_id", "node").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("held") - 1).alias("n_links"))
    result = rows.join(known, F.col("embedding") == F.col("known"), "left")
    component_id = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component_id.alias("component_id"), (F.col("vec_id") == component_id).alias("kept"))
