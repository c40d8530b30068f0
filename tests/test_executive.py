"""Executive summary and health queries against expected rows, with nulls, zeros and ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrine.plans import executive as EX
from vitrine.plans import kpis as K
from vitrine.plans import monitoring as M
from vitrine.plans.period import MARCH_2026
from vitrine.sources.tables import SCHEMAS

LOADED = dt.datetime(2026, 4, 1)
FACT = ("brand STRING, marketplace_id INT, date DATE, gmv DECIMAL(18,2), orders INT, canceled_orders INT, "
        "ad_spend DECIMAL(18,2), ad_revenue DECIMAL(18,2), total_fees DECIMAL(18,2), "
        "seller_shipping_cost DECIMAL(18,2)")


def _table(spark, name, rows):
    """Rows given as dictionaries; columns they leave out are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


@pytest.fixture(scope="module")
def loads(spark, tables):
    def day(number, brand="a", channel=1, **values):
        return {"ref_date": dt.date(2026, 3, number), "marketplace_id": channel, "brand": brand,
                "loaded_at": LOADED, **values}
    shops = [{"brand_key": b, "loja_id": n, "active": True} for n, b in enumerate("ab", 1)]
    return tables.derive(shops=_table(spark, "shops", shops), brand_daily=_table(spark, "brand_daily", [
        day(1, gmv=Decimal(10), orders=1, visitors=0, avg_delivery_hours=10.0, canceled_orders=2),
        day(1, gmv=Decimal(99), orders=9, loaded_at=dt.datetime(2026, 3, 2)),  # an earlier load
        day(2, gmv=None, orders=None, visitors=5, avg_delivery_hours=float("nan")),
        day(5, gmv=Decimal(30), orders=3, visitors=7, avg_delivery_hours=30.0),
        day(5, "b", gmv=Decimal(1), orders=4, visitors=None, avg_delivery_hours=None)]))


def test_volume_health_gives_values_or_reasons(loads):
    got = {(r.marketplace_id, r.metric): (r.value, r.reason) for r in EX.volume_health(loads).collect()}
    assert got[1, "gmv"] == (41.0, None) and got[1, "orders"] == (8.0, None)
    assert got[1, "visitors"] == (12.0, None) and got[1, "canceled_orders"] == (2.0, None)
    assert got[1, "avg_delivery_hours"] == (25.0, None)  # (10 * 1 + 30 * 3) / 4
    assert got[1, "returned_orders"] == (None, "metric not reported by the source")
    assert {reason for (channel, _), (_, reason) in got.items() if channel == 2} == {"no rows in period"}


def test_brand_daily_profile_counts_gaps(loads):
    got = [tuple(r) for r in M.brand_daily_profile(loads).orderBy("brand").collect()]
    assert got == [(1, "a", 3, dt.date(2026, 3, 1), dt.date(2026, 3, 5), 2, 1, 1, 1),
                   (1, "b", 1, dt.date(2026, 3, 5), dt.date(2026, 3, 5), 0, 0, 0, 0)]


def test_insight_pulse_ranks_rules(spark):
    rows = [("low_roas", "a/1", "medium", 5.0, "commercial"), ("low_roas", "b/1", "medium", 5.0, "commercial"),
            ("stale", "feed", "high", 1.0, "data_confidence"), ("brand_growth", "a", "low", 900.0, "commercial"),
            ("cancel_risk", "a/2", "medium", None, "commercial"), ("cancel_risk", "b/2", "high", 2.0, "commercial")]
    ins = spark.createDataFrame(rows, "rule STRING, subject STRING, severity STRING, magnitude DOUBLE, queue STRING")
    assert [tuple(r) for r in EX.insight_pulse(ins).orderBy("rank").collect()] == [
        (1, "cancel_risk", 2, "b/2", 2.0, "high"), (2, "stale", 1, "feed", 1.0, "high"),
        (3, "low_roas", 2, "b/1", 5.0, "medium")]


def test_goal_attainment_over_shared_channels(spark):
    day = dt.date(2026, 6, 10)
    f = spark.createDataFrame([("a", 1, day, Decimal(50)), ("a", 2, day, Decimal(500)),
                               ("b", 1, dt.date(2026, 6, 20), Decimal(7)), ("c", 1, day, Decimal(9))],
                              "brand STRING, marketplace_id INT, date DATE, gmv DECIMAL(18,2)")
    goals = spark.createDataFrame([("a", dt.date(2026, 6, 1), 1, Decimal(100)), ("b", dt.date(2026, 6, 1), 1, Decimal(0))],
                                  "brand STRING, ref_month DATE, marketplace_id INT, goal DECIMAL(18,2)")
    got = {r.brand: r for r in EX.goal_attainment(f, goals, as_of=dt.date(2026, 6, 15)).collect()}
    assert set(got) == {"a", "b", "TOTAL"}
    assert (got["a"].gmv, got["a"].attainment_pct, got["a"].projected_pct) == (Decimal(50), 50.0, 100.0)
    assert (got["b"].gmv, got["b"].attainment_pct) == (Decimal(0), None)
    assert got["TOTAL"].projected_gmv == 100.0


@pytest.fixture(scope="module")
def march(spark):
    """Channel 2 in March: (gmv, orders, canceled, spend, revenue, fees, shipping) of four brands."""
    rows = {"a": (400, 10, 0, 0, 0, -40, 8), "b": (300, 10, 1, 30, 90, -30, 3), "c": (200, 10, 1, 20, 20, -80, 2),
            "d": (100, 10, 9, None, None, None, None)}
    return spark.createDataFrame(
        [(brand, 2, dt.date(2026, 3, 9), Decimal(g), o, k, *[None if x is None else Decimal(x) for x in money])
         for brand, (g, o, k, *money) in rows.items()], FACT)


def test_channel_signals_and_their_explanations(march):
    got = {(r.brand, r.signal): r for r in EX.signal_explanations(march).collect()}
    assert set(got) == {(r.brand, r.signal) for r in K.channel_signals(march).collect()} == {
        ("a", "underused_ads"), ("b", "strong_roas"), ("c", "high_cost"), ("a", "high_shipping"), ("d", "no_data")}
    assert all(r.confirmed for r in got.values())
    unused = got["a", "underused_ads"]  # nothing spent, so its sales are compared
    assert (unused.metric, unused.value, unused.reference) == ("gmv", 400.0, 250.0)


def test_health_follows_risks_and_growth(march):
    march = march.withColumn("unique_buyers", F.lit(1))
    assert tuple(K.health_status(march).first()) == (None, 2, "attention")  # d's cancellations, c's cost
    calm = march.filter("brand = 'b'")  # nothing to compare one brand with
    assert tuple(K.health_status(calm).first())[1:] == (0, "healthy")


def test_rules_over_period_totals_equal_rules_over_days(tables):
    days, totals = K.fact_with_brand(tables), K.period_totals(tables, MARCH_2026)
    for rule in (K.channel_signals, K.cancel_risks, K.growth_changes, K.channel_cost_rows):
        a, b = [sorted(map(str, rule(f).collect())) for f in (days, totals)]
        assert a == b and a


def test_attention_queues_show_every_channel(loads, tables):
    ins = EX.insights(tables)
    rows = EX.attention_queues(tables, ins).collect()
    assert {(r.position, r.state) for r in rows if r.queue == "availability"} == {
        (n, "available") for n in (1, 2, 3)}
    rank = {"high": 1, "medium": 2, "low": 3}
    for queue in ("commercial", "data_confidence"):
        found = sorted((r for r in rows if r.queue == queue), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        assert [rank[r.state] for r in found] == sorted(rank[r.state] for r in found)
    assert len(rows) == ins.count() + 3
