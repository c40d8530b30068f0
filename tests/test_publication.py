"""Publication jobs on small tables the tests build: refresh with backup, restore, window replace,
snapshot guard and sync-if-changed — each idempotent and never touching rows outside its window."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from vitrine.plans import publication as PB
from vitrine.sources.tables import Tables

D = dt.date
SCHEMA = "date DATE, marketplace_id INT, loja_id INT, uf STRING, gmv DECIMAL(24,2), orders BIGINT"


def _scratch(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{name}-{uuid.uuid4().hex[:8]}"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


STORED = [(D(2026, 2, 27), 3, 1, "SP", Decimal("10.00"), 1),
          (D(2026, 3, 1), 3, 1, "SP", Decimal("20.00"), 2),
          (D(2026, 3, 2), 3, 1, "RJ", Decimal("5.00"), 1),
          (D(2026, 3, 2), 2, 1, "XX", Decimal("7.00"), 1),
          (D(2026, 4, 1), 3, 1, "SP", Decimal("9.00"), 1)]
RECOMPUTED = [(D(2026, 3, 1), 3, 1, "SP", Decimal("25.00"), 3),
              (D(2026, 3, 3), 3, 1, "MG", Decimal("4.00"), 1),
              (D(2026, 2, 27), 3, 1, "SP", Decimal("99.00"), 9)]
KEY = ["date", "marketplace_id", "loja_id", "uf"]
MARCH = (D(2026, 3, 1), D(2026, 3, 31))


def _replace(table, rows, spark, **kw):
    shops = spark.createDataFrame([(1,)], "loja_id int")
    return PB.window_replace_job(table, rows, *MARCH, ["gmv", "orders"], ["gmv", "orders", "uf"], shops, **kw)


def test_append_only_newer_days(spark):
    loaded = _rows(spark, [r for r in STORED if r[0] <= D(2026, 3, 1)])
    out = PB.append_new_days(loaded, _rows(spark, STORED))
    appended = sorted(r.date for r in out.filter("appended").collect())
    assert appended == [D(2026, 3, 2), D(2026, 3, 2), D(2026, 4, 1)]


def test_a_file_that_arrives_between_two_reads_is_seen(spark):
    root = _scratch(spark, "arrivals")
    row = spark.createDataFrame([("A", 1)], "brand STRING, marketplace_id INT")
    tables = Tables(spark, root)
    for n in (1, 2):
        row.write.mode("append").parquet(f"{root}/goals.parquet")
        assert tables.snapshot("brands", lambda: tables.goals.select("brand")).count() == n


def _channel1(tables, spark, rows):
    """Tables whose creator_daily holds the given (date, brand, creator, type, gmv, views) rows."""
    made = spark.createDataFrame(rows, "ref_date DATE, brand STRING, creator_handle STRING, "
                                       "content_type STRING, gmv DECIMAL(18,2), views BIGINT")
    return tables.derive(creator_daily=made.withColumns({
        "orders": F.lit(1).cast("long"), "live_sessions": F.lit(None).cast("int")}))


def test_csv_export_gives_back_quotes_and_line_ends(spark, tmp_path, monkeypatch):
    from vitrine.plans import products
    names = ['Kit "big", red', "two\nlines", " padded ", 'back\\"slash', "plain"]
    rows = [("aurel", f"S{i}", name, None, Decimal("1.00"), 1, 1, 0, 0.0, 1, 1.0) for i, name in enumerate(names)]
    made = spark.createDataFrame(rows, products.EXPORT_SCHEMA)
    monkeypatch.setattr(products, "product_export_rows", lambda t, p: made)
    back = products.product_csv_export(Tables(spark, str(tmp_path)), str(tmp_path))
    assert sorted(r.product_name for r in back.collect()) == sorted(names)
