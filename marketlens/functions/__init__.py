"""Column helpers shared by every job.

All helpers return Spark ``Column`` expressions built from
``pyspark.sql.functions`` so they stay inside whole-stage code generation;
none of them evaluates Python per row.
"""

from marketlens.functions.dates import iso_date, order_date, pgy_date, xhs_date
from marketlens.functions.numbers import (
    half_even,
    parse_decimal,
    parse_double,
    parse_long,
    ratio,
    ratio_half_even,
)
from marketlens.functions.text import (
    blank_to_null,
    contains_ci,
    contains_ci_any,
    strip_all,
    strip_header,
    tidy,
)

__all__ = [
    "blank_to_null",
    "contains_ci",
    "contains_ci_any",
    "half_even",
    "iso_date",
    "order_date",
    "parse_decimal",
    "parse_double",
    "parse_long",
    "pgy_date",
    "ratio",
    "ratio_half_even",
    "strip_all",
    "strip_header",
    "tidy",
    "xhs_date",
]
