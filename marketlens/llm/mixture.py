"""Mixing a corpus to target weights along a tree such as domain, language and source.

Weights share a token budget out from the root down.  A node never gets more
than its leaves can give in the allowed epochs; what it cannot take goes to
its siblings by their weights, and only what all of them cannot take is left
to the level above.  Each leaf then gives whole epochs and, of one more, the
documents that come first in a seeded order until its tokens are reached.
What is missing then, as no document is cut, is filled with the longest
documents that fit: first from the leaf itself, then from its siblings, and so
on up to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slots that a leaf's seeded order is cut into; only the slot in which its tokens end is sorted.
SLOT_BITS = 12
#: Up to so many leaves are sent to every executor; beyond, Spark shuffles.
MOST_SENT_LEAVES = 100_000


def count_words(text: Column) -> Column:
    """White-space separated words, the size measure where no other is given."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, float], budget: float, epochs: int) -> DataFrame:
    """Add ``budget``, the tokens that each leaf gives, to rows of ``levels`` and ``supply``.

    ``weights`` maps a node's path, its names joined by ``/``, to its weight
    among its siblings; nodes that are not named weigh 1, and a weight of 0
    leaves a node out.
    """
    known = F.create_map(*(F.lit(entry) for pair in weights.items() for entry in pair)) if weights else F.create_map(F.lit(""), F.lit(1.0))
    nodes = leaves.withColumn("capacity", F.col("supply") * epochs).withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        weight = F.coalesce(F.try_element_at(known, F.concat_ws("/", *path)), F.lit(1.0)).cast("double")
        siblings = nodes.groupBy(*path).agg(F.sum("capacity").cast("double").alias("most"), F.first("budget").alias("given")).withColumn("weight", weight).where("weight > 0")
        # Siblings fill up in this order; the level at which the budget is used up is the highest that any prefix leaves.
        filling = Window.partitionBy(*parent).orderBy(F.col("most") / F.col("weight"), *path)
        before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
        level = F.max("level").over(Window.partitionBy(*parent))
        shared = siblings.withColumn("level", (F.col("given") - before) / open_weight).select(*path, F.least("most", F.col("weight") * level).alias("share"))
        nodes = nodes.join(shared, path).withColumn("budget", F.greatest("share", F.lit(0.0))).drop("share")
    return nodes.drop("capacity")


def _fill_gaps(copies: DataFrame, due: DataFrame, path: Sequence[str], epochs: int) -> DataFrame:
    """Raise ``copies`` of the longest documents that fit into what each node at ``path`` still lacks of its ``due`` tokens."""
    node = F.struct(F.lit(0), *path)
    given = copies.groupBy(node.alias("node")).agg(F.sum(F.col("copies") * F.col("n_tokens")).alias("given"))
    lacks = due.groupBy(node.alias("node")).agg(F.sum("due").alias("due")).join(given, "node").select("node", (F.col("due") - F.col("given")).alias("lack")).where("lack > 0")
    spare = copies.where((F.col("copies") < epochs) & (F.col("n_tokens") > 0))
    sizes = spare.groupBy(node.alias("node"), "n_tokens").agg(F.sum(epochs - F.col("copies")).alias("held")).join(lacks, "node").where("n_tokens <= lack")
    # From the longest size down, as many of each as fit; a node has no more rows here than sizes.
    chosen = sizes.groupBy("node").agg(F.first("lack").alias("lack"), F.sort_array(F.collect_list(F.struct("n_tokens", "held")), False).alias("sizes"))
    chosen = chosen.select("node", F.expr("""inline(aggregate(sizes, struct(lack, cast(array() as array<struct<n_tokens:bigint,take:bigint>>) as taken),
        (state, size) -> if(size.n_tokens > state.lack, state, struct(
            state.lack - size.n_tokens * least(size.held, state.lack div size.n_tokens) as lack,
            concat(state.taken, array(struct(size.n_tokens as n_tokens, least(size.held, state.lack div size.n_tokens) as take))) as taken)),
        state -> state.taken))""")).checkpoint()
    few = F.broadcast if chosen.count() <= MOST_SENT_LEAVES else lambda frame: frame

    # The first of each size in the seeded order, found within shares of the documents before all are compared.
    more = spare.withColumn("node", node).join(few(chosen), ["node", "n_tokens"]).withColumn("nth", F.explode(F.sequence(F.col("copies"), F.lit(epochs - 1).cast("long"))))
    for part in ([F.pmod("order", F.lit(1024))], []):
        place = F.row_number().over(Window.partitionBy("node", "n_tokens", *part).orderBy("nth", "order", "row"))
        more = more.withColumn("place", place).where("place <= take").drop("place")
    more = more.groupBy("row").agg(F.count("*").alias("more")).checkpoint()
    few = F.broadcast if more.count() <= MOST_SENT_LEAVES else lambda frame: frame
    return copies.join(few(more), "row", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("more")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, float],
    share: float,
    epochs: int = 1,
    seed: int = 1,
    tokens: Column | None = None,
) -> DataFrame:
    """Rows (doc_id, one column a level, n_tokens, epoch): the documents of a mixture, once for each epoch that they are in.

    ``levels`` names the tree's levels from the root down with the column that
    tells each document's node; a null node is named ``unknown``.  ``share``
    is the budget as a share of all tokens, and ``tokens`` measures a document
    (words by default).  Null and empty texts have no tokens: they cost nothing
    and stay wherever their leaf gives any.  The mixture never holds more tokens
    than its budget, and less only if no document that is left would fit.
    """
    names = list(levels)
    measured = count_words(F.col("text")) if tokens is None else tokens
    sized = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), *(F.coalesce(column.cast("string"), F.lit("unknown")).alias(name) for name, column in levels.items()), measured.cast("long").alias("n_tokens")).checkpoint()
    leaves = sized.groupBy(*names).agg(F.sum("n_tokens").alias("supply")).checkpoint()
    total = leaves.agg(F.coalesce(F.sum("supply"), F.lit(0)).alias("total")).first()["total"]
    given = leaf_budgets(leaves, names, weights, share * total, epochs).where("budget > 0")
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    given = given.select(*names, whole.alias("whole"), F.floor(F.col("budget") - whole * F.col("supply")).alias("rest")).checkpoint()
    sent = F.broadcast if given.count() <= MOST_SENT_LEAVES else lambda frame: frame

    # The epoch that is not whole has an order of its own, so its number is part of the hash.
    order = F.xxhash64(F.lit(seed), "whole", "doc_id")
    drawn = sized.join(sent(given), names).withColumn("order", order).withColumn("slot", F.shiftrightunsigned("order", 64 - SLOT_BITS))
    # Documents that alone exceed what the leaf gives are passed over.
    fits = F.col("n_tokens") <= F.col("rest")
    drawn = drawn.withColumn("size", F.when(fits, F.col("n_tokens")).otherwise(0))
    slots = drawn.groupBy(*names, "slot").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    ends = slots.withColumn("until", F.sum("held").over(running)).where("until > rest")
    ends = ends.groupBy(*names).agg(F.min(F.struct("slot", (F.col("until") - F.col("held")).alias("before"))).alias("last"))
    placed = drawn.join(sent(ends), names, "left")

    inside = Window.partitionBy(*names, "slot").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    first = placed.where("last IS NULL OR slot < last.slot").withColumn("extra", F.lit(1))
    edge = placed.where("slot = last.slot").withColumn("extra", (F.col("last.before") + F.sum("size").over(inside) <= F.col("rest")).cast("int"))
    later = placed.where("slot > last.slot").withColumn("extra", F.lit(0))
    extra = F.when(F.col("n_tokens") == 0, 1).when(fits, F.col("extra")).otherwise(0)
    copies = first.union(edge).union(later).withColumn("copies", F.col("whole") + F.when(F.col("rest") > 0, extra).otherwise(0))
    copies = copies.select("row", "doc_id", *names, "n_tokens", "order", "copies").checkpoint()
    due = given.join(leaves, names).select(*names, (F.col("whole") * F.col("supply") + F.col("rest")).alias("due"))
    for depth in range(len(names), -1, -1):
        copies = _fill_gaps(copies, due, names[:depth], epochs)
    return copies.where("copies > 0").select("doc_id", *names, "n_tokens", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))).alias("epoch"))
