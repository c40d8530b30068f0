"""Column expressions shared by the KPI queries.

The value rules are the same everywhere: missing is null and never 0; ratios are recomputed from sums
and are null when the denominator is 0 or null; many totals turn a zero sum into null.
All helpers are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; null when the denominator is 0 or null."""
    d = col(den).cast("double")
    return F.when(d != 0, col(num).cast("double") / d)


def pct(num: str | Column, den: str | Column) -> Column:
    """100 * num / den as double; null on a zero or null denominator."""
    return ratio(num, den) * F.lit(100.0)


def change_pct(cur: str | Column, prev: str | Column) -> Column:
    """100 * (cur - prev) / prev; null when prev is null or 0."""
    p = col(prev).cast("double")
    return F.when(p != 0, (col(cur).cast("double") - p) / p * F.lit(100.0))


def zero_to_null(c: str | Column) -> Column:
    return F.nullif(col(c), F.lit(0))


def zero_or_nan_to_null(c: str | Column) -> Column:
    x = col(c)
    return F.when(~(x.isNull() | F.isnan(x.cast("double")) | (x == 0)), x)


def sum_or_null(c: str | Column) -> Column:
    """Sum of non-null values; null when there is none or when the sum is 0."""
    s = F.sum(col(c))
    return F.when(s != 0, s)


def sum0(c: str | Column) -> Column:
    """Sum with null treated as 0, also for an empty group."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def money_ratio(num: str | Column, den: str | Column, scale: int = 2,
                out: str = "decimal(14,2)") -> Column:
    """Decimal num / den rounded half-up; null when den is 0 or null."""
    d = col(den)
    return F.when(d != 0, F.round(col(num) / d, scale)).cast(out)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def is_canceled(status: str | Column) -> Column:
    """Substring cancel test: status contains 'cancel' in any case; null status is not canceled."""
    return F.coalesce(F.lower(col(status)).contains("cancel"), F.lit(False))


def utc_ts(text: str) -> Column:
    """A UTC instant literal, independent of the session time zone ('2026-04-01T00:00:00Z')."""
    return F.lit(text).cast("timestamp")


def date_lit(d: str | dt.date) -> Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c), "month")
