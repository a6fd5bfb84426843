"""Licence notices in texts, by their rarest words and where those stand to each other.

Each notice is known by the words that fewest documents hold.  Wherever a
text has one of them, the place says where the notice would begin; places
that agree add up their weights, and a notice's key phrase must stand there
word by word.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import same_words, words_of


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrase in it that must be present."""

    label: str
    text: str
    key: str

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_offset(self) -> int:
        words, key = self.words, self.key.split()
        return next(at for at in range(len(words)) if words[at : at + len(key)] == key)


#: Phrases that name a licence by themselves.
PHRASES = (
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
)
#: Opening words of well-known licence notices.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Notice("gpl", "under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
)
#: Rare words of a notice that are looked up.
ANCHORS = 4
#: Weight share of its rare words from which a notice counts as present.
LEAST_SHARE = 0.7


def word_weights(words: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of a short list, over all rows of ``words``."""
    held = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counted = words.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = {row.word: row.n for row in counted.collect()}  # one row a word of the list
    return {word: math.log1p((1 + counts.get("", 0)) / (1 + counts.get(word, 0))) for word in vocabulary}


def scan_licences(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Rows (doc_id, n_words, places, labels, score) with the licences that each text names.

    ``places`` holds (begin, label) for each occurrence of a phrase, in order,
    ``labels`` the sorted labels of phrases and notices, ``score`` the largest
    weight share of a notice's rare words that stand as they should (1 for a
    phrase).  Null and empty texts have no words and score 0; each row of
    ``docs`` gives one row.
    """
    known = (*phrases, *notices)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words_of(F.col("text")).alias("words"))
    weights = word_weights(texts, sorted({word for notice in known for word in notice.words}))
    anchors = {notice: _anchors(notice, weights, 1 if notice in phrases else ANCHORS) for notice in known}
    rare = sorted({word for chosen in anchors.values() for word, _ in chosen})

    at = F.filter(F.transform("words", lambda word, place: F.when(word.isin(rare), F.struct(place.alias("place"), word.alias("word")))), lambda hit: hit.isNotNull())
    indexed = texts.select("doc_id", "words", at.alias("at"))
    begins = F.flatten(F.array(*(_places(phrase, anchors[phrase]) for phrase in phrases)))
    shares = F.array(*(F.struct(_share(notice, anchors[notice], weights).alias("share"), F.lit(notice.label).alias("label")) for notice in notices))
    empty = F.size("at") == 0
    found = indexed.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(empty, F.array().cast("array<struct<begin:int,label:string>>")).otherwise(F.array_sort(begins)).alias("places"),
        F.when(empty, F.array().cast("array<struct<share:double,label:string>>")).otherwise(shares).alias("shares"),
    )
    present = F.transform(F.filter("shares", lambda s: s["share"] >= LEAST_SHARE), lambda s: s["label"])
    score = F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("shares", lambda s: s["share"])), F.lit(0.0)))
    return found.select("doc_id", "n_words", "places", F.array_sort(F.array_distinct(F.concat("places.label", present))).alias("labels"), score.alias("score"))


def _anchors(notice: Notice, weights: dict[str, float], most: int) -> list[tuple[str, int]]:
    """The notice's rarest words that stand in it once, with their offsets."""
    once = [(word, at) for at, word in enumerate(notice.words) if notice.words.count(word) == 1]
    return sorted(once, key=lambda entry: (-weights[entry[0]], entry[1]))[:most]


def _starts(anchors: list[tuple[str, int]]) -> Column:
    """Where a notice would begin, by each place of its rare words."""

    def starts(word: str, offset: int) -> Column:
        return F.transform(F.filter("at", lambda hit: hit["word"] == word), lambda hit: hit["place"] - offset)

    return F.array_distinct(F.flatten(F.array(*(starts(word, offset) for word, offset in anchors))))


def _places(notice: Notice, anchors: list[tuple[str, int]]) -> Column:
    """(begin, label) wherever the whole notice stands word by word."""
    words = F.array(*map(F.lit, notice.words))
    begins = F.filter(_starts(anchors), lambda begin: same_words(F.col("words"), begin, words))
    return F.transform(begins, lambda begin: F.struct(begin.alias("begin"), F.lit(notice.label).alias("label")))


def _share(notice: Notice, anchors: list[tuple[str, int]], weights: dict[str, float]) -> Column:
    """The largest share of the rare words' weight that agrees on a beginning where the key phrase stands; else 0."""
    key = F.array(*map(F.lit, notice.key.split()))
    whole = sum(weights[word] for word, _ in anchors)
    starts = F.filter(_starts(anchors), lambda begin: same_words(F.col("words"), begin + notice.key_offset, key))

    def share(begin: Column) -> Column:
        agree = (F.when(same_words(F.col("words"), begin + offset, F.array(F.lit(word))), weights[word] / whole).otherwise(0.0) for word, offset in anchors)
        return sum(agree, F.lit(0.0))

    return F.least(F.coalesce(F.array_max(F.transform(starts, share)), F.lit(0.0)), F.lit(1.0))
