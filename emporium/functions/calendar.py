"""Calendar expressions: integer date keys and the parts of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column | str, missing: int | None = 0) -> Column:
    """``yyyyMMdd`` as an integer; ``missing`` (default 0) when the value is null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    key = (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
    return key if missing is None else F.coalesce(key, F.lit(missing))


def key_to_date(key: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` key; null for 0 or null."""
    c = F.col(key) if isinstance(key, str) else key
    return F.when(c > 0, F.make_date((c / 10000).cast("int"), ((c / 100) % 100).cast("int"), (c % 100).cast("int")))


def iso_weekday(d: Column) -> Column:
    """Weekday with Monday as 1 and Sunday as 7 (``dayofweek`` starts on Sunday)."""
    return (F.weekday(d) + 1).cast("int")


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def is_weekend(d: Column) -> Column:
    return F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int")
