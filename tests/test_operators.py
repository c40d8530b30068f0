"""Reusable operators against brute-force Python on small frames with ties, nulls and repeats."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.dedup import (earliest_ts_nulls_last, latest_per_key, smallest,
                                     winning_file_lines)
from vitrine.operators.diff import except_both, key_diff, parity, to_scales
from vitrine.operators.intervals import count_overlaps
from vitrine.operators.ranking import (kth_smallest, nearest_rank, pareto, running_sum_before,
                                       running_sums, top_k)


def test_latest_per_key_nulls_last_and_ties(spark):
    rows = [("a", dt.datetime(2026, 1, 2), 1, "x"), ("a", None, 9, "y"),
            ("a", dt.datetime(2026, 1, 2), 3, "z"), ("b", None, 1, "p"), ("b", None, 2, "q")]
    df = spark.createDataFrame(rows, "k STRING, ts TIMESTAMP, rid INT, v STRING")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("ts"), F.col("rid")]).collect()}
    assert got == {"a": "z", "b": "q"}
    first = {r.k: r.v for r in latest_per_key(df, ["k"], [earliest_ts_nulls_last("ts"),
                                                            smallest("rid")]).collect()}
    assert first == {"a": "x", "b": "p"}


def test_winning_file_keeps_all_lines_of_largest_file(spark):
    rows = [("o1", 10, 1), ("o1", 10, 2), ("o1", 12, 1), ("o2", 10, 1), ("o2", 10, 2)]
    df = spark.createDataFrame(rows, "order_id STRING, file_id INT, line INT").withColumn(
        "brand", F.lit("b"))
    got = sorted((r.order_id, r.file_id, r.line) for r in winning_file_lines(df).collect())
    assert got == [("o1", 12, 1), ("o2", 10, 1), ("o2", 10, 2)]


def test_key_diff_null_safe(spark):
    a = spark.createDataFrame([(1, None), (2, 5), (3, 7)], "k INT, v INT")
    b = spark.createDataFrame([(1, None), (2, 6), (4, 1)], "k INT, v INT")
    got = {r.k: r.status for r in key_diff(a, b, ["k"], ["v"]).collect()}
    assert got == {1: "same", 2: "changed", 3: "a_only", 4: "b_only"}


def test_except_both_distinct_rows(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, 3)], "k INT, v INT")
    b = spark.createDataFrame([(1, None), (2, 4)], "k INT, v INT")
    got = sorted((r.side, r.k, r.v) for r in except_both(a, b, ["k", "v"]).collect())
    assert got == [("a_only", 2, 3), ("b_only", 2, 4)]


def test_decimals_take_the_scale_they_are_compared_at(spark):
    rows = [(Decimal("0.00005"), 7), (Decimal("-0.00005"), None), (None, 1), (Decimal("999.99999"), 2)]
    df = spark.createDataFrame(rows, "rate DECIMAL(8,5), n INT")
    got = to_scales(df, {"rate": 4, "n": 2, "other": 1}).collect()
    assert [r.rate for r in got] == [Decimal("0.0001"), Decimal("-0.0001"), None, Decimal("1000.0000")]
    assert [r.n for r in got] == [7, None, 1, 2]
    with pytest.raises(TypeError):
        to_scales(df.withColumn("rate", F.col("rate").cast("double")), {"rate": 4})


def test_parity_exact_text(spark):
    a = spark.createDataFrame([(1, Decimal("1.10")), (1, None)], "c INT, g DECIMAL(10,2)")
    b = spark.createDataFrame([(1, Decimal("1.10"))], "c INT, g DECIMAL(10,2)")
    got = {r.metric: (r.source_value, r.target_value, r.equal) for r in
           parity(a, b, ["c"], {"rows": F.count(F.lit(1)), "g": F.sum("g")}).collect()}
    assert got == {"rows": ("2", "1", False), "g": ("1.10", "1.10", True)}


def test_running_sum_matches_plain_window(spark):
    random.seed(7)
    rows = [(f"p{i}", Decimal(random.choice([5, 5, 7, 100, 3, 1]) * (i % 13 + 1)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "p STRING, v DECIMAL(12,2)")
    got = {r.p: r.sum_before for r in running_sum_before(
        df, "v", [F.col("p").asc()], rows_per_partition=40).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc, want = Decimal(0), {}
    for p, v in ordered:
        want[p] = acc
        acc += v
    assert got == want


def test_running_sum_splits_a_hot_tied_value(spark):
    rows = [(f"p{i:04d}", Decimal(7) if i % 3 == 0 else Decimal(i % 50 + 1)) for i in range(900)]
    df = spark.createDataFrame(rows, "p STRING, v DECIMAL(12,2)")
    out = running_sum_before(df, "v", [F.col("p").asc()], rows_per_partition=50)
    got = {r.p: (r.sum_before, r.total) for r in out.collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    acc, total = Decimal(0), sum(v for _, v in rows)
    for p, v in ordered:
        assert got[p] == (acc, total)
        acc += v


def test_running_sum_over_many_slices_with_another_column(spark):
    """Sums and totals come from one and the same cut into slices."""
    n = 400_000
    df = spark.range(n).select("id", (F.pmod(F.xxhash64("id"), F.lit(1000)) + 1).alias("v"),
                               F.repeat(F.lit("x"), 20).alias("name"))
    out = running_sum_before(df, "v", [F.col("id")], rows_per_partition=n // 20)
    last = out.orderBy("v", F.desc("id")).first()
    total = df.agg(F.sum("v")).first()[0]
    assert last.total == total and last.sum_before == total - last.v
    exact = out.withColumn("next", F.lead("sum_before").over(
        Window.orderBy(F.desc("v"), "id"))).filter("next != sum_before + v")
    assert out.count() == n and exact.count() == 0


def test_pareto_classes_and_sums(spark):
    rows = [("a", 50), ("b", 30), ("c", 15), ("d", 5), ("e", 0)]
    df = spark.createDataFrame(rows, "p STRING, v INT")
    got = {r.p: r["class"] for r in pareto(df, "v", [F.col("p")]).collect()}
    assert got == {"a": "A", "b": "B", "c": "C", "d": "D"}


def test_nearest_rank_and_kth(spark):
    vals = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0]
    df = spark.createDataFrame([("x", v) for v in vals] + [("x", None)], "g STRING, v DOUBLE")
    s = sorted(vals)
    p75 = nearest_rank(df, ["g"], "v", 0.75).first()["value"]
    assert p75 == s[round(0.75 * (len(s) - 1))]
    many = spark.createDataFrame([(float(i % 97),) for i in range(2000)], "v DOUBLE")
    srt = sorted(float(i % 97) for i in range(2000))
    for k in (1, 1000, 1001, 2000):
        assert kth_smallest(many, "v", k, buckets=16) == srt[k - 1]
    hot = spark.createDataFrame([(5.0 if i % 3 else float(i),) for i in range(3000)], "v DOUBLE")
    hot_sorted = sorted(5.0 if i % 3 else float(i) for i in range(3000))
    for k in (1, 1500, 2999):
        assert kth_smallest(hot, "v", k, buckets=8) == hot_sorted[k - 1]


def test_count_overlaps_matches_pairs(spark):
    random.seed(3)
    base = dt.date(2026, 1, 1)
    rows = []
    for i in range(60):
        if i % 10 == 0:
            rows.append(("g" + str(i % 2), i, None, None))
            continue
        s = base + dt.timedelta(days=random.randint(0, 40))
        rows.append(("g" + str(i % 2), i, s, s + dt.timedelta(days=random.randint(0, 10))))
    df = spark.createDataFrame(rows, "g STRING, id INT, s DATE, e DATE")
    got = {r.id: r.overlaps for r in count_overlaps(df, ["g"], "id", "s", "e").collect()}
    for g, i, s, e in rows:
        if s is None:
            assert got[i] is None
            continue
        want = sum(1 for g2, j, s2, e2 in rows
                   if g2 == g and j != i and s2 is not None and s2 <= e and e2 >= s)
        assert got[i] == want


def test_top_k_global_and_grouped(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 1), ("b", 2)], "g STRING, v INT")
    grouped = top_k(df.withColumn("id", F.monotonically_increasing_id()), ["g"],
                    [F.col("v").desc(), F.col("id")], 2)
    assert sorted((r.g, r.rank) for r in grouped.collect()) == [("a", 1), ("a", 2), ("b", 1)]
    glob = top_k(df, [], [F.col("v").desc(), F.col("g")], 3)
    assert [(r.rank, r.v) for r in glob.orderBy("rank").collect()] == [(1, 3), (2, 3), (3, 2)]


def test_running_sums_within_groups_over_many_slices(spark):
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).when(F.col("id") % 7 == 0, "small")
        .otherwise("large").alias("g"), "id", (F.col("id") % 5).alias("v"), F.lit("x").alias("extra"))
    order = [F.col("v").desc(), F.col("id").asc()]
    got = running_sums(rows, "v", order, by=("g",), rows_per_partition=500)
    w = Window.partitionBy("g").orderBy(*order)
    want = rows.select(
        "g", "id", F.row_number().over(w),
        F.coalesce(F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        F.sum("v").over(Window.partitionBy("g")))
    assert (sorted(map(tuple, got.select("g", "id", "position", "sum_before", "total").collect()),
                   key=str) == sorted(map(tuple, want.collect()), key=str))
