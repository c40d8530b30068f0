"""Typing rules for exported text: each rule has a value form and a never-throwing validity form.

Exports arrive as text. A value is first cleaned (trimmed; '' and '-' mean missing), then matched
against the exact format of its field *before* it is converted, because Spark's lenient casts accept
forms the exports never use (``try_cast('1e2' as decimal)`` is 100, padded numbers parse). Every
conversion uses ``try_*`` functions so an impossible date gives null instead of failing the job.

A rule returns a pair ``(value, invalid)``: ``invalid`` is true when the cleaned text is present but
does not parse; missing input is never invalid by itself (required-ness is checked separately).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.exprs import col

# Exact text formats of exported values.
RE_MONEY_BR = r"^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$"    # 1.234,56  -12,5  300
RE_COUNT_BR = r"^[0-9]+(\.[0-9]{3})*$"                   # 1.234  87
RE_WHOLE = r"^[0-9]+$"                                    # 0  12
RE_SIGNED = r"^-?[0-9]+$"                                 # -3  12
RE_DECIMAL_DOT = r"^-?[0-9]+(\.[0-9]+)?$"                 # 12.5  -7
RE_DATE_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"             # 2026-03-01
RE_PERCENT = r"^-?[0-9]+([.,][0-9]+)?%?$"                 # 3,25%  12.50%  4
RE_TS_ISO_MINUTE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
RE_DATE_BR = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$"
RE_TS_BR_SECONDS = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
RE_HOUR_BR = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"
RE_RANGE_BR = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})-([0-9]{2})/([0-9]{2})/([0-9]{4})$"


def clean_text(c: str | Column) -> Column:
    """Trimmed text; blank and the '-' placeholder become null."""
    t = F.trim(col(c))
    return F.when(~t.isin("", "-"), t)


class Clean:
    """Marks a column that already holds cleaned text, so rules skip cleaning it again. Jobs
    clean each field once in its own projection, then apply several rules to the result."""

    def __init__(self, name: str):
        self.name = name


def _text(c) -> Column:
    return F.col(c.name) if isinstance(c, Clean) else clean_text(c)


def _group_int(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def money_br(c: str | Column, out: str = "decimal(14,2)") -> tuple[Column, Column]:
    """Brazilian money text ('1.234,56'); US form, NaN and junk are invalid."""
    t = _text(c)
    ok = t.rlike(RE_MONEY_BR)
    value = F.when(ok, F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit(".")).try_cast(out))
    invalid = t.isNotNull() & (~ok | value.isNull())
    return value, F.coalesce(invalid, F.lit(False))


def count_br(c: str | Column, out: str = "int") -> tuple[Column, Column]:
    """Whole count, digits only or with '.' thousands groups ('1.234')."""
    t = _text(c)
    ok = t.rlike(RE_COUNT_BR)
    value = F.when(ok, F.replace(t, F.lit("."), F.lit("")).try_cast(out))
    invalid = t.isNotNull() & (~ok | value.isNull())
    return value, F.coalesce(invalid, F.lit(False))


def whole_number(c: str | Column, out: str = "int") -> tuple[Column, Column]:
    """Non-negative whole number written with digits only; '1.5', '-1', '2,0' are invalid."""
    t = _text(c)
    ok = t.rlike(RE_WHOLE)
    value = F.when(ok, t.try_cast(out))
    invalid = t.isNotNull() & (~ok | value.isNull())
    return value, F.coalesce(invalid, F.lit(False))


def signed_whole(c: str | Column, out: str = "bigint") -> tuple[Column, Column]:
    """Whole number with an optional minus sign; '1e2', '+1' and '1.0' are invalid."""
    t = _text(c)
    value = F.when(t.rlike(RE_SIGNED), t.try_cast(out))
    return value, t.isNotNull() & value.isNull()


def decimal_dot(c: str | Column, out: str = "decimal(38,6)") -> tuple[Column, Column]:
    """Number with '.' before its decimals and no thousands groups; 'NaN', '1e2' and '1,5' are
    invalid."""
    t = _text(c)
    value = F.when(t.rlike(RE_DECIMAL_DOT), t.try_cast(out))
    return value, t.isNotNull() & value.isNull()


def either(c: str | Column, true: str, false: str) -> tuple[Column, Column]:
    """Boolean from the two words that a field uses, e.g. 'Yes' and 'No'; any other text is invalid."""
    t = _text(c)
    value = F.when(t == true, F.lit(True)).when(t == false, F.lit(False))
    return value, t.isNotNull() & value.isNull()


def percent(c: str | Column, out: str = "decimal(8,2)") -> tuple[Column, Column]:
    """Percent with ',' or '.' decimals and an optional '%' sign ('3,25%' -> 3.25)."""
    t = _text(c)
    ok = t.rlike(RE_PERCENT)
    value = F.when(ok, F.replace(F.replace(t, F.lit("%"), F.lit("")), F.lit(","), F.lit(".")).try_cast(out))
    invalid = t.isNotNull() & (~ok | value.isNull())
    return value, F.coalesce(invalid, F.lit(False))


def ts_iso_minute(c) -> tuple[Column, Column]:
    """'YYYY-MM-DD HH:MM' naive timestamp with a calendar check (the strict parser returns null for
    impossible dates and times; the session clock is UTC, so the wall-clock value is kept)."""
    t = _text(c)
    ok = t.rlike(RE_TS_ISO_MINUTE)
    value = F.when(ok, F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm")).cast("timestamp_ntz"))
    invalid = t.isNotNull() & value.isNull()
    return value, F.coalesce(invalid, F.lit(False))


def ts_br_seconds(c: str | Column) -> tuple[Column, Column]:
    """'DD/MM/YYYY HH:MM:SS' naive timestamp with a calendar check."""
    t = _text(c)
    p = RE_TS_BR_SECONDS
    ok = t.rlike(p)
    value = F.when(ok, F.try_make_timestamp_ntz(
        _group_int(t, p, 3), _group_int(t, p, 2), _group_int(t, p, 1),
        _group_int(t, p, 4), _group_int(t, p, 5), _group_int(t, p, 6)))
    invalid = t.isNotNull() & value.isNull()
    return value, F.coalesce(invalid, F.lit(False))


def date_from_parts(y: Column, m: Column, d: Column) -> Column:
    """Calendar date or null when it does not exist (31/02)."""
    return F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def date_iso(c: str | Column) -> tuple[Column, Column]:
    """'YYYY-MM-DD' date with a calendar check."""
    t = _text(c)
    value = F.when(t.rlike(RE_DATE_ISO), F.try_to_date(t, "yyyy-MM-dd"))
    return value, t.isNotNull() & value.isNull()


def date_br(c: str | Column) -> tuple[Column, Column]:
    """'DD/MM/YYYY' date with a calendar check."""
    t = _text(c)
    p = RE_DATE_BR
    ok = t.rlike(p)
    value = F.when(ok, date_from_parts(_group_int(t, p, 3), _group_int(t, p, 2),
                                       _group_int(t, p, 1)))
    invalid = t.isNotNull() & value.isNull()
    return value, F.coalesce(invalid, F.lit(False))


def hour_br(c: str | Column) -> tuple[Column, Column, Column]:
    """'DD/MM/YYYY HH:00' → (date, hour, invalid); a minute other than 00 or hour > 23 is invalid."""
    t = _text(c)
    p = RE_HOUR_BR
    ok = t.rlike(p)
    d = date_from_parts(_group_int(t, p, 3), _group_int(t, p, 2), _group_int(t, p, 1))
    hour = _group_int(t, p, 4)
    minute = _group_int(t, p, 5)
    good = ok & d.isNotNull() & (hour <= 23) & (minute == 0)
    return (F.when(good, d), F.when(good, hour),
            F.coalesce(t.isNotNull() & ~good, F.lit(False)))


def range_br(c: str | Column) -> tuple[Column, Column, Column]:
    """'DD/MM/YYYY-DD/MM/YYYY' → (start, end, invalid); impossible dates or start > end invalid."""
    t = _text(c)
    p = RE_RANGE_BR
    ok = t.rlike(p)
    d0 = date_from_parts(_group_int(t, p, 3), _group_int(t, p, 2), _group_int(t, p, 1))
    d1 = date_from_parts(_group_int(t, p, 6), _group_int(t, p, 5), _group_int(t, p, 4))
    good = ok & d0.isNotNull() & d1.isNotNull() & (d0 <= d1)
    return (F.when(good, d0), F.when(good, d1),
            F.coalesce(t.isNotNull() & ~good, F.lit(False)))


def label_kind(c: str | Column) -> Column:
    """Row type of a shop-statistics period label by its form (not its validity)."""
    t = _text(c)
    return (F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}-[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
                   F.lit("period_total"))
            .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.lit("daily"))
            .when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"), F.lit("hourly")))
