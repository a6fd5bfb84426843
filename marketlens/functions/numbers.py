"""Number parsing, guarded ratios and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as text: optional sign, digits with an optional
# fraction, optional exponent.  Guards the casts below, because Spark's
# string-to-double cast also accepts forms such as "1.5d", "NaN" and
# "Infinity" that exports never mean as numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: Column | str) -> Column:
    """Text to double; anything that is not a plain number is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_long(c: Column | str) -> Column:
    """Text to bigint through a double, truncated toward zero.

    ``"3.0"`` gives 3 and ``"7.9"`` gives 7; out-of-range values are NULL.
    """
    d = parse_double(c)
    return F.when(F.abs(d) < F.lit(9.2e18), d.cast("bigint"))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Text to a decimal money value; unparseable or overflowing is NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def half_even(c: Column | str, scale: int) -> Column:
    """Round a double half-to-even at ``scale`` decimals.

    The value is scaled first and rounded to an integer, which matches
    ``round_even`` in other engines for ratios of integers.
    """
    factor = float(10**scale)
    return F.bround(_col(c).cast("double") * F.lit(factor), 0) / F.lit(factor)


def ratio(num: Column | str, den: Column | str, when_zero: Column | float | None = None) -> Column:
    """``num / den`` as a double; ``when_zero`` (default NULL) if ``den`` is 0 or NULL."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    return F.when(den != 0, num / den).otherwise(fallback)


def ratio_half_even(
    num: Column | str, den: Column | str, scale: int, when_zero: Column | float | None = None
) -> Column:
    """Guarded ratio rounded half-even at ``scale`` decimals."""
    num, den = _col(num).cast("double"), _col(den).cast("double")
    factor = float(10**scale)
    fallback = when_zero if isinstance(when_zero, Column) else F.lit(when_zero).cast("double")
    scaled = F.bround(num * F.lit(factor) / den, 0) / F.lit(factor)
    return F.when(den != 0, scaled).otherwise(fallback)
