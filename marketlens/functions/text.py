"""Text cleaning and literal search as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (tabs, U+3000 ideographic
# space and NBSP included): the set a cell's text is trimmed of.
WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# A byte-order mark, which export tools put before the first header.
BOM = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _edge_trim(c: Column, chars: str) -> Column:
    """``btrim`` only when the first or last character is one of ``chars``.

    Most cells have nothing to trim, and checking two characters is much
    cheaper than ``btrim``, which walks the whole text.
    """
    charset = F.lit(chars)
    at_edge = (F.instr(charset, F.left(c, F.lit(1))) > 0) | (F.instr(charset, F.right(c, F.lit(1))) > 0)
    return F.when(at_edge, F.btrim(c, charset)).otherwise(c)


def strip_all(c: Column | str) -> Column:
    """Remove white space (tabs and U+3000 too) from both ends.

    Spark's ``trim`` only removes ASCII spaces, so the full set of
    white-space characters is trimmed explicitly.
    """
    return _edge_trim(_col(c), WHITESPACE)


def strip_header(c: Column | str) -> Column:
    """Trim a header cell, also dropping a leading byte-order mark."""
    return _edge_trim(_col(c), WHITESPACE + BOM)


def blank_to_null(c: Column | str) -> Column:
    """Empty string becomes NULL; anything else is kept as is."""
    c = _col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def tidy(c: Column | str) -> Column:
    """Trim a raw cell and turn a blank result into NULL."""
    return blank_to_null(strip_all(c))


def contains_ci(c: Column | str, needle: str) -> Column:
    """Literal, case-insensitive substring test (no wildcards, no regex)."""
    return F.instr(F.lower(_col(c)), needle.lower()) > 0


def contains_ci_any(columns: Iterable[Column | str], needle: str) -> Column:
    """True when ``needle`` occurs literally in any of ``columns``.

    NULL columns never match, so the result is a plain boolean.
    """
    tests = [F.coalesce(contains_ci(c, needle), F.lit(False)) for c in columns]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out
