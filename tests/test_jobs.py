"""Jobs over the small table set: invariants, brute-force cross-checks, idempotent writes and
streams that converge to their batch result."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from vitrine.plans import bazaar as B
from vitrine.plans import daily_fact as DF
from vitrine.plans import exports as X
from vitrine.plans import feeds as FD
from vitrine.plans import kpis as K
from vitrine.plans import monitoring as M
from vitrine.plans import products as P
from vitrine.plans import regional as R
from vitrine.plans.period import Period
from vitrine.streaming import jobs as S


def _scratch(spark, name):
    return f"{spark.conf.get('spark.checkpoint.dir')}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_channel3_daily_matches_python(tables):
    lines = [r.asDict() for r in X.typed_order_lines(tables).collect()]
    win = {}
    for r in lines:
        k = (r["brand"], r["order_id"])
        win[k] = max(win.get(k, r["file_id"]), r["file_id"])
    orders = defaultdict(lambda: {"lines": []})
    for r in lines:
        if r["file_id"] == win[(r["brand"], r["order_id"])]:
            orders[(r["brand"], r["order_id"])]["lines"].append(r)
    days = defaultdict(lambda: {"gmv": Decimal(0), "orders": 0, "canceled": 0})
    for (brand, _), o in orders.items():
        ls = o["lines"]
        created = max(x["order_created_at"] for x in ls)
        status = max(x["order_status"] for x in ls)
        amounts = [x["order_amount"] for x in ls if x["order_amount"] is not None]
        d = days[(created.date(), brand)]
        if "cancel" in status.lower():
            d["canceled"] += 1
        else:
            d["orders"] += 1
            d["gmv"] += max(amounts) if amounts else Decimal(0)
    got = {(r.date, r.brand): (r.gmv or Decimal(0), r.orders, r.canceled_orders)
           for r in B.channel3_order_daily(tables).collect()}
    want = {k: (v["gmv"], v["orders"], v["canceled"]) for k, v in days.items() if v["orders"] > 0}
    assert got == want
    for r in B.channel3_order_daily(tables).collect():
        want_ticket = (None if r.gmv is None
                       else (r.gmv / r.orders).quantize(Decimal("0.01"), ROUND_HALF_UP))
        assert r.avg_ticket == want_ticket


def test_daily_fact_key_is_unique_and_checks_are_complete(tables):
    f = DF.daily_fact(tables)
    dup = f.groupBy(*DF.FACT_KEY).count().filter("count > 1").count()
    assert dup == 0
    checks = {r.check: r for r in DF.fact_quality_checks(tables).collect()}
    assert set(checks) == set(DF.CHECK_SEVERITY)
    assert all(r.passed == (r.failed == 0) for r in checks.values())


def test_trend_adds_up_to_overview(tables):
    r = K.trend_reconciliation(K.fact_with_brand(tables)).first()
    assert r.gmv_ok and r.orders_ok


def test_pareto_classes_partition_the_total(tables):
    p = P.pareto_classes(tables).collect()
    if not p:
        return
    total = sum(r.gmv for r in p)
    summary = {r["class"]: r for r in P.pareto_summary(tables).collect()}
    assert set(summary) == {"A", "B", "C", "D"}
    assert sum(r.gmv for r in summary.values()) == total
    assert max(p, key=lambda r: (r.gmv, r.brand))["class"] == "A"
    shares = sorted(p, key=lambda r: (-r.gmv, r.brand, r.sku_ref_key, r.product_name))
    assert all(a.prev_share <= b.prev_share for a, b in zip(shares, shares[1:]))


def test_regional_coverage_never_exceeds_eligible(tables):
    rows = R.regional_daily_rows(tables)
    assert rows.filter(F.col("uf_resolved") > F.col("uf_eligible")).count() == 0
    assert rows.filter(F.col("cost_resolved") > F.col("cost_eligible")).count() == 0
    assert R.regional_staging_checks(rows).filter("failed > 0").count() == 0


def test_product_fact_reconciles_with_its_lines(tables):
    assert P.product_source_recon(tables).filter(~F.col("ok")).count() == 0
    inv = {r.check: r.violations for r in P.product_invariants(tables).collect()}
    assert inv["duplicate_key"] == 0 and inv["rate_mismatch"] == 0


def test_landing_is_idempotent(spark, tables):
    root = _scratch(spark, "landing")
    first = X.land_exports_job(tables, root)
    second = X.land_exports_job(tables, root)
    assert first["manifest"] > 0
    assert all(v == 0 for v in second.values())
    landed = spark.read.parquet(f"{root}/order_export_lines")
    assert landed.count() == first["order_export_lines"]


def _stops_at(monkeypatch, nth):
    """Make the nth Parquet write of a job fail before it writes."""
    from pyspark.sql import DataFrameWriter
    real, calls = DataFrameWriter.parquet, []

    def parquet(self, path, *args, **kwargs):
        calls.append(path)
        if len(calls) == nth:
            raise InterruptedError(path)
        return real(self, path, *args, **kwargs)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)


@pytest.mark.parametrize("nth", [1, 2, 3, 4])
def test_landing_stopped_before_a_write_and_run_again(spark, tables, monkeypatch, nth):
    root = _scratch(spark, f"landing-stopped-{nth}")
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        _stops_at(m, nth)
        X.land_exports_job(tables, root)
    counts = X.land_exports_job(tables, root)
    assert X.landed_rows(spark, root, "order_export_lines").count() == counts["order_export_lines"]


@pytest.mark.parametrize("nth", [1, 2, 3])
def test_typing_stopped_before_a_write_and_run_again(spark, tables, monkeypatch, nth):
    root = _scratch(spark, f"typing-stopped-{nth}")
    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        _stops_at(m, nth)
        X.write_typed_lines_job(tables, root)
    X.write_typed_lines_job(tables, root)
    want = X.order_lines_split(tables)[0].select(*X.TYPED_ORDER_COLUMNS)
    got = X.stored_typed_lines(spark, root).select(*X.TYPED_ORDER_COLUMNS)
    assert got.count() == want.count() and want.exceptAll(got).count() == 0


def test_wide_order_lines_stay_where_they_are_read(spark, tables):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "3kb")  # the export lines are larger than that, their few repeated keys are not
    try:
        plan = X.order_lines_split(tables)[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert not [x for x in plan.splitlines() if "SortMergeJoin" in x and "source_row_number" in x]


def test_order_lines_are_converted_once(spark, tables):
    checked = X.order_lines_checked(tables)
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("gettimestamp(") == 1


def test_status_drift_finds_changed_and_missing_lines(tables):
    typed = X.typed_order_lines(tables).select("file_id", "source_row_number", "order_status")
    first, second = typed.orderBy("file_id", "source_row_number").take(2)

    def at(r):
        return (F.col("file_id") == r.file_id) & (F.col("source_row_number") == r.source_row_number)

    damaged = typed.filter(~at(first)).withColumn(
        "order_status", F.when(at(second), "never exported").otherwise(F.col("order_status")))
    before = M.status_drift(tables, typed).agg(F.sum("drifted"), F.sum("untyped")).first()
    after = M.status_drift(tables, damaged).agg(F.sum("drifted"), F.sum("untyped")).first()
    assert (after[0] - before[0], after[1] - before[1]) == (1, 1)


def _replay(df, col, target, parts=3):
    lo, hi = df.agg(F.min(F.unix_micros(F.col(col).cast("timestamp"))),
                    F.max(F.unix_micros(F.col(col).cast("timestamp")))).first()
    width = max(1, (hi - lo) // parts + 1)
    tagged = df.withColumn("_p", F.coalesce(
        ((F.unix_micros(F.col(col).cast("timestamp")) - lo) / width).cast("int"), F.lit(parts)))
    for i in range(parts + 1):
        tagged.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(target)


def test_late_rows_stream_converges_and_restarts(spark, tables):
    base = _scratch(spark, "late")
    _replay(tables.brand_daily, "loaded_at", f"{base}/src")
    d0, d1 = dt.date(2026, 1, 1), dt.date(2026, 12, 31)
    served = S.run_late_rows(spark, f"{base}/src", f"{base}/out", f"{base}/cp",
                             tables.active_shops, d0, d1, max_files_per_trigger=1)
    got = S.served_daily_view(served.read(), tables.active_shops)
    want = FD.served_daily_rows(tables, d0, d1)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    versions = served.versions()
    S.run_late_rows(spark, f"{base}/src", f"{base}/out", f"{base}/cp", tables.active_shops, d0,
                    d1, max_files_per_trigger=1)
    assert served.versions() == versions


def test_intraday_stream_equals_batch(spark, tables):
    base = _scratch(spark, "intraday")
    _replay(tables.shop_orders, "updated_at", f"{base}/src")
    brands = tables.active_shops.select("brand")
    hourly = S.run_intraday(spark, f"{base}/src", f"{base}/out", f"{base}/cp", brands,
                            max_files_per_trigger=1)
    batch = S.hourly_from_orders(S.current_video_orders(tables.shop_orders, brands))
    assert sorted(map(tuple, hourly.read().select(*batch.columns).collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)


def test_dedup_stream_keeps_first_upload(spark, tables):
    base = _scratch(spark, "dedup")
    files = tables.export_files.select("file_id", "file_sha256", "sheet_name", "uploaded_at")
    arrivals = tables.order_export_lines.join(files.select("file_id", "uploaded_at"), "file_id")
    _replay(arrivals, "uploaded_at", f"{base}/src")
    kept = S.run_dedup_lines(spark, f"{base}/src", f"{base}/out", f"{base}/cp", files,
                             max_files_per_trigger=1)
    got = S.all_batches(spark, kept)
    key = ["file_sha256", "sheet_name", "source_row_number"]
    assert got.count() == got.select(*key).distinct().count()
    want = S._first_upload(tables.order_export_lines.join(files, "file_id").select(
        *key, "uploaded_at", "file_id", "order_id"))
    assert sorted(map(tuple, got.select(*key, "file_id", "order_id").collect()), key=str) == \
        sorted(map(tuple, want.select(*key, "file_id", "order_id").collect()), key=str)


def test_period_defaults_are_march():
    assert Period.month(2026, 3).comparison().start == dt.date(2026, 2, 1)
    assert os.environ["TEST_DATA_DIR"]


def test_typed_lines_written_incrementally(spark, tables):
    root = _scratch(spark, "typed")
    first = X.write_typed_lines_job(tables, root)
    second = X.write_typed_lines_job(tables, root)
    assert first["typed"] == X.typed_order_lines(tables).count()
    assert second["typed"] == 0
    assert "buyer_username" not in spark.read.parquet(f"{root}/typed_order_lines").columns


def test_typing_reads_new_files_only(spark, tables):
    root = _scratch(spark, "typed-new")
    files, lines = tables.export_files, tables.order_export_lines
    typed = X.typed_order_lines(tables).groupBy("file_id").count().orderBy("file_id").collect()
    late = typed[-1].file_id
    X.write_typed_lines_job(tables.derive(export_files=files.filter(F.col("file_id") != late)), root)
    # The lines of files that are done are gone by now; an older upload of one of them turns up.
    again = files.filter(F.col("file_id") == typed[0].file_id).select(
        *[F.lit(-1).cast("bigint").alias("file_id") if c == "file_id" else
          F.lit("2020-01-01").cast("timestamp").alias(c) if c == "uploaded_at" else F.col(c)
          for c in files.columns])
    copied = lines.filter(F.col("file_id") == typed[0].file_id).withColumn("file_id", F.lit(-1).cast("bigint"))
    later = tables.derive(export_files=files.unionByName(again), order_export_lines=lines.filter(
        F.col("file_id") == late).unionByName(copied))
    assert X.write_typed_lines_job(later, root)["typed"] == typed[-1]["count"]
    assert X.stored_typed_lines(spark, root).count() == sum(r["count"] for r in typed)
    assert X.write_typed_lines_job(later, root)["typed"] == 0


def test_typed_exports_written_with_quarantine(spark, tables):
    root = _scratch(spark, "typed_exports")
    paths = X.write_typed_exports_job(tables, root)
    stats = spark.read.parquet(paths["typed_shop_stats"]).count()
    bad = spark.read.parquet(paths["typed_shop_stats_quarantine"]).count()
    raw = tables.shop_stats_rows.join(X.new_file_ids(tables), "file_id", "left_semi").count()
    assert stats + bad == raw


def test_load_stops_at_orders_without_sub_total(spark):
    schema = "eligible_null_subtotal long, unexpected long"
    with pytest.raises(DF.CriticalCheckFailure, match="2 order"):
        DF.require_video_subtotals(spark.createDataFrame([(0, 1), (2, 0), (None, None)], schema))
    with pytest.warns(UserWarning, match="3 order"):
        assert DF.require_video_subtotals(spark.createDataFrame([(0, 1), (0, 2)], schema)) == 3
    assert DF.require_video_subtotals(spark.createDataFrame([], schema)) == 0


def test_growth_changes_follow_the_period(spark):
    day = dt.date
    f = spark.createDataFrame(
        [("a", 1, day(2026, 3, 5), 20_000), ("a", 1, day(2026, 4, 5), 30_000),
         ("a", 1, day(2026, 5, 5), 15_000)], "brand string, marketplace_id int, date date, gmv int") \
        .withColumns({c: F.lit(0) for c in ("total_fees", "ad_revenue", "ad_spend")})
    found = {month: [(r.direction, r.change_pct) for r in
                     K.growth_changes(f, p=Period.month(2026, month)).collect()] for month in (4, 5)}
    assert found == {4: [("growth", pytest.approx(50))], 5: [("fall", pytest.approx(-50))]}
