"""Reporting periods: inclusive date ranges, comparison periods and trend granularity.

These are small driver-side values (two dates), turned into ``between`` filters that Parquet pushes
down. A whole calendar month compares with the previous calendar month; any other range compares with
the same number of days just before it.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

MAX_PERIOD_DAYS = 366
AUTO_DAY_LIMIT = 92
CHANNEL_ORDER = (1, 2, 3)


def _d(x: str | dt.date) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(x)


@dataclass(frozen=True)
class Period:
    start: dt.date
    end: dt.date

    @staticmethod
    def of(start: str | dt.date, end: str | dt.date) -> Period:
        p = Period(_d(start), _d(end))
        if p.start > p.end:
            raise ValueError(f"period starts after it ends: {p.start} > {p.end}")
        if p.days > MAX_PERIOD_DAYS:
            raise ValueError(f"period of {p.days} days exceeds {MAX_PERIOD_DAYS}")
        return p

    @staticmethod
    def month(year: int, month: int) -> Period:
        return Period(dt.date(year, month, 1),
                      dt.date(year, month, calendar.monthrange(year, month)[1]))

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    @property
    def is_whole_month(self) -> bool:
        return (self.start.day == 1 and self.start.year == self.end.year
                and self.start.month == self.end.month
                and self.end.day == calendar.monthrange(self.end.year, self.end.month)[1])

    def comparison(self) -> Period:
        if self.is_whole_month:
            y, m = (self.start.year - 1, 12) if self.start.month == 1 else (
                self.start.year, self.start.month - 1)
            return Period.month(y, m)
        end = self.start - dt.timedelta(days=1)
        return Period(end - dt.timedelta(days=self.days - 1), end)


def resolve_granularity(p: Period, granularity: str = "auto") -> str:
    if granularity == "auto":
        return "day" if p.days <= AUTO_DAY_LIMIT else "month"
    if granularity not in ("day", "week", "month"):
        raise ValueError(f"unknown granularity {granularity!r}")
    return granularity


def parse_channels(text: str | None) -> tuple[int, ...]:
    """Channel set from '1,3' / 'all' / None: deduplicated, in canonical order."""
    if text is None or text.strip().lower() in ("", "all"):
        return CHANNEL_ORDER
    wanted = {int(x) for x in text.split(",") if x.strip()}
    bad = wanted - set(CHANNEL_ORDER)
    if bad:
        raise ValueError(f"unknown channel(s): {sorted(bad)}")
    return tuple(c for c in CHANNEL_ORDER if c in wanted)


MARCH_2026 = Period.month(2026, 3)
FEBRUARY_2026 = Period.month(2026, 2)


def closed_window(today: dt.date, days: int, source_max: dt.date | None = None) -> Period:
    """The last ``days`` closed days: ending the day before ``today`` (business time), or at the
    source's newest date when that is earlier (a late source never shows an open day)."""
    end = today - dt.timedelta(days=1)
    if source_max is not None and source_max < end:
        end = source_max
    return Period(end - dt.timedelta(days=days - 1), end)


def calendar_dimension(spark, start: str | dt.date, end: str | dt.date):
    """Calendar rows from ``start`` to ``end``: ISO week and year, quarter, month bounds, weekend.

    Generated by Spark from a date sequence (one row per day)."""
    from pyspark.sql import functions as F
    d0, d1 = _d(start), _d(end)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(d0), F.lit(d1))).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
        F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekofyear("date").alias("iso_week"),
        F.year(F.date_sub(F.next_day(F.col("date"), "Mon"), 4)).alias("iso_year"),
        F.trunc("date", "month").alias("month_start"), F.last_day("date").alias("month_end"),
        F.to_date(F.date_trunc("week", F.col("date").cast("timestamp"))).alias("week_start"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"))
