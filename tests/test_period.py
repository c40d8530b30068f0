from __future__ import annotations

import datetime as dt

import pytest

from vitrine.plans.period import Period, parse_channels, resolve_granularity


def test_whole_month_compares_with_previous_month():
    p = Period.month(2026, 3)
    assert p.is_whole_month
    assert p.comparison() == Period(dt.date(2026, 2, 1), dt.date(2026, 2, 28))
    jan = Period.month(2026, 1).comparison()
    assert jan == Period(dt.date(2025, 12, 1), dt.date(2025, 12, 31))


def test_other_ranges_compare_with_days_just_before():
    p = Period.of("2026-04-01", "2026-06-30")
    assert p.days == 91
    assert p.comparison() == Period(dt.date(2025, 12, 31), dt.date(2026, 3, 31))
    half = Period.of("2026-03-01", "2026-03-15")
    assert half.comparison() == Period(dt.date(2026, 2, 14), dt.date(2026, 2, 28))


def test_limits_and_granularity():
    with pytest.raises(ValueError):
        Period.of("2026-01-01", "2027-01-05")
    with pytest.raises(ValueError):
        Period.of("2026-02-01", "2026-01-01")
    assert resolve_granularity(Period.of("2026-04-01", "2026-06-30")) == "day"
    assert resolve_granularity(Period.of("2026-01-01", "2026-06-30")) == "month"


def test_channel_parsing():
    assert parse_channels("3,1,3") == (1, 3)
    assert parse_channels("all") == (1, 2, 3)
    assert parse_channels(None) == (1, 2, 3)
    with pytest.raises(ValueError):
        parse_channels("4")


def test_closed_window_and_calendar(spark):
    from vitrine.plans.period import calendar_dimension, closed_window
    w = closed_window(dt.date(2026, 7, 1), 7)
    assert (w.start, w.end) == (dt.date(2026, 6, 24), dt.date(2026, 6, 30))
    late = closed_window(dt.date(2026, 7, 1), 7, source_max=dt.date(2026, 6, 25))
    assert late.end == dt.date(2026, 6, 25)
    cal = {r.date: r for r in calendar_dimension(spark, "2026-12-28", "2027-01-04").collect()}
    assert len(cal) == 8
    assert cal[dt.date(2027, 1, 1)].iso_year == 2026 and cal[dt.date(2027, 1, 1)].iso_week == 53
    assert cal[dt.date(2027, 1, 4)].week_start == dt.date(2027, 1, 4)
    assert cal[dt.date(2027, 1, 2)].is_weekend and not cal[dt.date(2027, 1, 4)].is_weekend
