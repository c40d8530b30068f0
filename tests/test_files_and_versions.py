"""Exported files, day-versioned tables and buyer sketches, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine import entrypoints as E
from vitrine.plans import bazaar, daily_fact, exports, file_intake
from vitrine.sources.tables import Tables


def _put(root, kind, file_id, content, brand="aurel"):
    folder = root / f"source_type={kind}" / f"brand={brand}" / f"file_id={file_id}"
    folder.mkdir(parents=True)
    (folder / "export.csv").write_bytes(content if isinstance(content, bytes) else content.encode())


def test_manifest_of_odd_files(spark, tmp_path):
    # All files are made up for the test; some are damaged on purpose.
    orders = 'order_id,product_name\nA,"Kit, ""big""\r\nred"\n\nB,x\n'
    files = {
        1: ("orders", orders), 2: ("orders", orders), 3: ("orders", "﻿order_id ,product_name\n"),
        4: ("ads", 'A "note\nPeríodo,01/02/2026 - 28/02/2026\n\nad_seq,ad_name\n1,x\n'),
        5: ("ads", "Período,28/02/2026 - 01/02/2026\nad_name\nx\ny\n"), 6: ("ads", "ad_name\nx"),
        7: ("orders", ""), 8: ("orders", b"order_id,product_name\n\xff\xfe,x\n"), 9: ("orders", "a,b\n1,2\n")}
    for file_id, (kind, content) in files.items():
        _put(tmp_path, kind, file_id, content)
    got = {r.file_id: r for r in file_intake.folder_manifest(spark, str(tmp_path)).collect()}
    assert {i: (r.lines_above, r.data_rows, r.copies) for i, r in got.items()} == {
        1: (0, 2, 2), 2: (0, 2, 2), 3: (0, 0, 1), 4: (3, 1, 1), 5: (1, 2, 1), 6: (0, 1, 1),
        7: (None, 0, 1), 8: (None, 0, 1), 9: (None, 0, 1)}
    assert got[1].sha256 == hashlib.sha256(orders.encode()).hexdigest()
    assert got[3].headers == ["order_id ", "product_name"]
    assert (got[4].period_start, got[4].period_end) == (dt.date(2026, 2, 1), dt.date(2026, 2, 28))
    assert got[5].period_start is None and got[6].period_start is None
    assert [i for i, r in got.items() if r.error] == [i for i in got if i in (7, 8, 9)]


def test_landed_rows_shorter_and_longer_than_their_header(spark, tmp_path):
    folder, landing = tmp_path / "in", str(tmp_path / "landed")
    _put(folder, "orders", 1, "order_id,product_name,order_status,order_status\nA,x\nB,y,,paid\nC,z,open,paid,more\n")
    file_intake.land_files_job(spark, str(folder), landing)
    rows = file_intake.landed_lines(spark, landing)
    got = rows.select("order_id", "product_name", "order_status", "quantity").collect()
    assert sorted(map(tuple, got)) == [("A", "x", None, None), ("B", "y", "paid", None), ("C", "z", "open", None)]
    # Every column has the work of one row's headers behind it, so it must be done once for all of them.
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("map_keys") == 1


def test_landing_reads_a_column_under_any_of_its_headers(spark, tmp_path):
    folder, landing = tmp_path / "in", str(tmp_path / "landed")
    _put(folder, "orders", 1, 'source_row_number,order_id,order_status,product_name\n1,A,paid," a\nb "\n')
    _put(folder, "orders", 2, "product_name ,order_status ,order_id ,source_row_number \nX,open,B,1\n")
    _put(folder, "orders", 3, "order_id,order_status,product_name,source_row_number,order_status\n"
                              "C,,Y,1,paid\nD,open,Y,2,\n")
    _put(folder, "orders", 4, b"")
    assert file_intake.land_files_job(spark, str(folder), landing) == {"files": 3, "rows": 4}
    assert file_intake.land_files_job(spark, str(folder), landing) == {"files": 0, "rows": 0}
    _put(folder, "orders", 5, "order_id,product_name\nE,Z\n")
    assert file_intake.land_files_job(spark, str(folder), landing) == {"files": 1, "rows": 1}
    got = file_intake.landed_lines(spark, landing).select(
        "file_id", "source_row_number", "order_id", "order_status", "product_name", "brand")
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 1, "A", "paid", " a\nb ", "aurel"), (2, 1, "B", "open", "X", "aurel"),
        (3, 1, "C", "paid", "Y", "aurel"), (3, 2, "D", "open", "Y", "aurel"),
        (5, None, "E", None, "Z", "aurel")]
    raw = spark.read.parquet(f"{landing}/order_export_lines").filter("file_id = 3 and row_number = 1").first()
    assert raw.payload["order_status__col4"] == "paid"


def _fact(spark, rows):
    return spark.createDataFrame([(dt.date(2026, 1, d), 1, m, g, 1) for d, m, g in rows],
                                 "date date, loja_id int, marketplace_id int, gmv double, orders long").withColumn(
        "gmv", F.col("gmv").cast("decimal(18,2)"))


def test_snapshot_differences_equal_comparing_all_files(spark, small):
    lines = defaultdict(lambda: defaultdict(list))
    for r in exports.typed_order_lines(Tables(spark, small)).collect():
        lines[r.brand, r.order_id][r.file_id].append(r)

    def largest(rows, name):
        return max((r[name] for r in rows if r[name] is not None), default=None)

    want = {}
    for order, files in lines.items():
        views = [(sorted(str((r.sku_ref, r.variation_name, r.quantity)) for r in rows),
                  (largest(rows, "order_amount"), sum(r.product_subtotal for r in rows)),
                  (largest(rows, "order_status"), largest(rows, "return_status")),
                  largest(rows, "order_created_at"), largest(rows, "delivery_state"))
                 for rows in files.values()]
        if len(files) > 1:
            want[order] = (len(files), *[any(v[i] != views[0][i] for v in views) for i in range(5)])
    got = bazaar.order_snapshot_diff(Tables(spark, small)).select(
        "brand", "order_id", "files", "items_differ", "money_differs", "status_differs", "dates_differ",
        "place_differs").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got} == want and any(True in v for v in want.values())


def test_snapshot_differences_deal_the_lines_once(spark, small):
    plan = bazaar.order_snapshot_diff(Tables(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_batch_checks_count_rows_of_every_kind(spark):
    day, shops = dt.date(2026, 3, 1), spark.createDataFrame([(1,), (2,)], "loja_id int")
    rows = [(day, 1, 1, 5.0, 1), (day, 1, 1, -1.0, -2), (day, 1, 1, None, None), (day, 3, 2, 1.0, 1),
            (day, None, 2, 1.0, 1), (None, 2, 9, 1.0, -1), (dt.date(2027, 1, 1), 2, 3, 1.0, 1)]
    made = spark.createDataFrame(rows, "date date, loja_id int, marketplace_id int, gmv double, orders long")
    got = {r.check: (r.failed, r.passed) for r in
           daily_fact.fact_quality_checks_of(made, shops, dt.date(2026, 7, 1)).collect()}
    want = {"gmv_non_negative": 1, "date_range": 2, "key_not_null": 2, "known_shop": 2, "known_channel": 1,
            "orders_non_negative": 2, "duplicate_key": 3}
    assert got == {check: (n, n == 0) for check, n in want.items()}
    empty = daily_fact.fact_quality_checks_of(made.limit(0), shops, dt.date(2026, 7, 1)).collect()
    assert len(empty) == 7 and all(r.failed == 0 and r.passed for r in empty)
