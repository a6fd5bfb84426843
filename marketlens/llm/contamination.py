"""Benchmark passages in training documents, by a prefix-filtered set join on rare words.

Every window of an item must occur whole, so its rarest word has to: that
word is all the prefix the join needs.  Word positions and text lengths rule
out most pairs it finds, and the rest are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import same_words, words_of

#: Up to so many windows (about 0.3 KB each) are sent to every executor; beyond, Spark shuffles.
MOST_SENT_WINDOWS = 100_000


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Rows (window, item_ids): each run of ``window_words`` item words, or a shorter item's words, with its items."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    begins = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(begins, lambda begin: F.slice("words", begin, window_words))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 13) -> DataFrame:
    """Rows (doc_id, n_words, n_hit, item_ids) with the words of each document that benchmark items cover.

    A document word is hit if it lies in an occurrence of an item's window.
    Null and empty texts have no words, hit nothing and are never hit; items
    with equal texts are all named.  Repeated document rows each get a row.
    """
    windows = item_windows(items, window_words).checkpoint()
    small = windows.count() <= MOST_SENT_WINDOWS
    sent = F.broadcast if small else lambda frame: frame
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))

    item_words = windows.select("window", F.posexplode("window").alias("offset", "word"))
    vocabulary = item_words.select("word").distinct()
    counts = texts.select(F.explode("words").alias("word")).join(sent(vocabulary), "word").groupBy("word").agg(F.count("*").alias("held"))
    ranked = item_words.join(counts, "word", "left").groupBy("window").agg(F.min(F.struct(F.coalesce("held", F.lit(0)).alias("held"), "word", "offset")).alias("rarest"))
    index = ranked.where("rarest.held > 0").join(windows, "window").select("rarest.word", "rarest.offset", "window", "item_ids").checkpoint()

    places = texts.select("doc_id", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "word"))
    met = places.join(sent(index), "word").withColumn("begin", F.col("place") - F.col("offset"))
    fitting = met.where((F.col("begin") >= 0) & (F.col("begin") + F.size("window") <= F.col("n_words")))
    candidates = fitting.groupBy(F.col("doc_id").alias("in_doc")).agg(F.collect_set(F.struct("begin", "window", "item_ids")).alias("candidates"))

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(candidates, F.col("doc_id").eqNullSafe(F.col("in_doc")), "left")
    found = found.select("doc_id", words_of(F.col("text")).alias("words"), "candidates")
    present = F.filter("candidates", lambda c: same_words(F.col("words"), c["begin"], c["window"]))
    hits = found.select("doc_id", F.size("words").alias("n_words"), F.coalesce(present, F.array()).alias("hits"))
    covered = F.flatten(F.transform("hits", lambda hit: F.sequence(hit["begin"], hit["begin"] + F.size(hit["window"]) - 1)))
    return hits.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.transform("hits", lambda hit: hit["item_ids"]))).alias("item_ids"),
    )
