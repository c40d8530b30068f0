"""Typing rules on exported text, including the malformed forms exports contain."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from vitrine.functions import parse as P


def _eval(spark, values, rule):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    out = rule("v")
    cols = [c.alias(f"c{i}") for i, c in enumerate(out)]
    return [tuple(r) for r in df.select(*cols).collect()]


def test_clean_text(spark):
    df = spark.createDataFrame([("  a ",), ("",), ("-",), (None,), (" - ",)], "v STRING")
    assert [r[0] for r in df.select(P.clean_text("v")).collect()] == ["a", None, None, None, None]


def test_money_brazilian_forms(spark):
    got = _eval(spark, ["1.234,56", " 12,5 ", "300", "-7,00", "1,234.56", "NaN", "-", "", None,
                        "12.50", "1.2345,00", "0,123"], P.money_br)
    assert got == [
        (Decimal("1234.56"), False), (Decimal("12.50"), False), (Decimal("300.00"), False),
        (Decimal("-7.00"), False), (None, True), (None, True), (None, False), (None, False),
        (None, False), (None, True), (None, True), (None, True)]


def test_whole_number_quantity(spark):
    got = _eval(spark, ["3", " 0 ", "1.5", "-1", "2,0", "", None, "1e2"], P.whole_number)
    assert got == [(3, False), (0, False), (None, True), (None, True), (None, True),
                   (None, False), (None, False), (None, True)]


def test_signed_whole_numbers(spark):
    got = _eval(spark, ["-3", " 12 ", "1e2", "+1", "1.0", "-", "", None, "99999999999999999999"],
                P.signed_whole)
    assert got == [(-3, False), (12, False), (None, True), (None, True), (None, True),
                   (None, False), (None, False), (None, False), (None, True)]


def test_decimals_with_a_dot(spark):
    got = _eval(spark, ["12.5", "-7", "1,5", "1.234,56", "NaN", "Infinity", "1e2", ".5", "-", None],
                P.decimal_dot)
    assert got == [(Decimal("12.500000"), False), (Decimal("-7.000000"), False), *[(None, True)] * 6,
                   (None, False), (None, False)]


def test_either_of_two_words(spark):
    got = _eval(spark, ["Yes", " No ", "yes", "Sim", "", None], lambda c: P.either(c, "Yes", "No"))
    assert got == [(True, False), (False, False), (None, True), (None, True), (None, False),
                   (None, False)]


def test_iso_dates(spark):
    got = _eval(spark, ["2026-02-28", "2026-02-30", "2026-2-28", "28/02/2026", "2026-02-28 10:00", "-"],
                P.date_iso)
    assert got == [(dt.date(2026, 2, 28), False), *[(None, True)] * 4, (None, False)]


def test_counts_with_thousands(spark):
    got = _eval(spark, ["1.234", "87", "1.23", "-", "12,0"], P.count_br)
    assert got == [(1234, False), (87, False), (None, True), (None, False), (None, True)]


def test_percent(spark):
    got = _eval(spark, ["3,25%", "12.50%", "4", "abc"], P.percent)
    assert got == [(Decimal("3.25"), False), (Decimal("12.50"), False), (Decimal("4.00"), False),
                   (None, True)]


def test_iso_minute_timestamp(spark):
    got = _eval(spark, ["2026-03-01 10:05", "2026-02-31 10:00", "31/02/2026 10:00",
                        "2026-03-01 10:000", "2026-03-01 24:00", "-"], P.ts_iso_minute)
    assert got == [(dt.datetime(2026, 3, 1, 10, 5), False), (None, True), (None, True),
                   (None, True), (None, True), (None, False)]


def test_brazilian_dates_hours_and_ranges(spark):
    assert _eval(spark, ["01/03/2026", "31/02/2026", "1/3/2026"], P.date_br) == [
        (dt.date(2026, 3, 1), False), (None, True), (None, True)]
    assert _eval(spark, ["01/03/2026 13:00", "01/03/2026 13:30", "01/03/2026 25:00"],
                 P.hour_br) == [(dt.date(2026, 3, 1), 13, False), (None, None, True),
                                (None, None, True)]
    assert _eval(spark, ["01/03/2026-05/03/2026", "05/03/2026-01/03/2026",
                         "01/03/2026-31/02/2026"], P.range_br) == [
        (dt.date(2026, 3, 1), dt.date(2026, 3, 5), False), (None, None, True),
        (None, None, True)]


def test_label_kind(spark):
    df = spark.createDataFrame([("01/03/2026-05/03/2026",), ("01/03/2026",),
                                ("01/03/2026 10:00",), ("março",)], "v STRING")
    assert [r[0] for r in df.select(P.label_kind("v")).collect()] == [
        "period_total", "daily", "hourly", None]


def test_seconds_timestamp(spark):
    got = _eval(spark, ["10/06/2026 23:59:59", "31/06/2026 10:00:00", "-"], P.ts_br_seconds)
    assert got == [(dt.datetime(2026, 6, 10, 23, 59, 59), False), (None, True), (None, False)]


def test_state_codes_and_status(spark):
    from vitrine.functions.lookups import canonical_status, state_code
    df = spark.createDataFrame([("São Paulo", 3, " Cancelado "), ("SÃO PAULO", 1, "CANCELLED"),
                                ("Sao Paulo", 2, "weird"), (None, 2, None)],
                               "s STRING, mp INT, st STRING")
    rows = df.select(state_code("s"), canonical_status("mp", "st")).collect()
    assert [tuple(r) for r in rows] == [("SP", "canceled"), ("XX", "canceled"),
                                        ("XX", "unknown"), ("XX", "unknown")]
    assert df.select(F.count("*")).first()[0] == 4
