"""Date parsing for the export formats, without ANSI errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order export dates: 2025-07-20, 2025/07/20, optionally followed by a time.
_ORDER_DATE = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.][0-9]+)?)?)?$"
# XHS dates such as 2026年06月01日12时00分00秒, found anywhere in the cell.
_XHS_DATE = r"([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日"
# Influencer sheet dates: 2025/3/31 or 2025-10-21.
_PGY_DATE = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"
# Zhihu exports use ISO dates only.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _ymd(c: Column, pattern: str) -> Column:
    """Build a date from the three groups of ``pattern``; impossible dates are NULL."""
    y = F.regexp_extract(c, pattern, 1)
    m = F.regexp_extract(c, pattern, 2)
    d = F.regexp_extract(c, pattern, 3)
    text = F.concat_ws("-", y, m, d)
    return F.when(c.rlike(pattern), F.try_to_date(text, "yyyy-M-d"))


def order_date(c: Column | str) -> Column:
    """Order export date (``yyyy-MM-dd`` or ``yyyy/MM/dd``, optional time)."""
    c = _col(c)
    # The cast reads the date before a space or T, and impossible dates as NULL.
    return F.when(c.rlike(_ORDER_DATE), F.translate(c, "/", "-").try_cast("date"))


def xhs_date(c: Column | str) -> Column:
    """First ``y年M月D日`` date anywhere in the text; an impossible one is NULL."""
    return _ymd(_col(c), _XHS_DATE)


def pgy_date(c: Column | str) -> Column:
    """``Y/M/D`` or ``Y-M-D``; anything else is NULL."""
    return _ymd(_col(c), _PGY_DATE)


def iso_date(c: Column | str) -> Column:
    """Strict ISO ``yyyy-MM-dd``; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
