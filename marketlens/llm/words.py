"""Words of texts as column expressions: runs of digits, Latin letters and non-ASCII characters, A-Z as a-z."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything between words once A-Z are lower-cased.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text in order; null and empty texts have none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def same_words(words: Column, begin: Column, phrase: Column) -> Column:
    """Whether ``phrase`` stands in ``words`` from ``begin`` on, counted from 0."""
    return (begin >= 0) & (F.slice(words, F.greatest(begin, F.lit(0)) + 1, F.size(phrase)) == phrase)
