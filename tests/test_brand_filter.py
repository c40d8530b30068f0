"""The brand filter of the KPI queries: the rows of a brand do not depend on which others are chosen."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from vitrine.plans import kpis as K

CHOSEN = ["aurel", "bruma"]
SCHEMA = ("brand STRING, marketplace_id INT, date DATE, gmv DECIMAL(18,2), orders INT, "
          "canceled_orders INT, units_sold INT, unique_buyers INT, visitors INT, ad_spend DECIMAL(18,2), "
          "ad_revenue DECIMAL(18,2), total_fees DECIMAL(18,2), seller_shipping_cost DECIMAL(18,2), "
          "gmv_video DECIMAL(18,2), gmv_live DECIMAL(18,2), gmv_card DECIMAL(18,2)")


@pytest.fixture(scope="module")
def fact(spark):
    """Four brands on three channels over five months, with ties, zeros and nulls."""
    rows = []
    for number, brand in enumerate(["aurel", "bruma", "cedro", "duna"]):
        for channel in (1, 2, 3):
            for month in range(2, 7):
                for day in (1, 15, 28):
                    gmv = Decimal(5000 * (number + 1) + 700 * channel * (month % 3) * (1 - 2 * (number % 2)))
                    missing = brand == "bruma" and channel == 3
                    rows.append((brand, channel, dt.date(2026, month, day), None if missing else gmv,
                                 10 * (number + 1), 8 if brand == "aurel" else 1, 20, 8, 400 + number,
                                 None if number == 1 else Decimal(100 * number), Decimal(900), Decimal(-50),
                                 Decimal(10 * number), Decimal(10), Decimal(0), None))
    return spark.createDataFrame(rows, SCHEMA).cache()


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", [
    K.brand_table, K.monthly_brand_gmv, K.brand_window_summary, K.kpi_drilldown, K.brand_velocity_7d,
    K.brand_matrix, K.channel_signals, K.cancel_risks])
def test_rows_of_chosen_brands_stay_the_same(fact, query):
    everything = query(fact)
    assert everything.count() > 0
    assert _rows(query(fact, brands=CHOSEN)) == _rows(everything.filter(everything.brand.isin(CHOSEN)))


def test_reference_rows_stay_beside_chosen_brands(fact):
    got = K.channel_cost_rows(fact, brands=CHOSEN)
    everything = K.channel_cost_rows(fact)
    assert _rows(got) == _rows(everything.filter(everything.brand.isin(*CHOSEN, "MEDIAN", "P75")))


@pytest.mark.parametrize("query", [
    K.channel_kpis, K.overview, K.gmv_trend, K.channel_trend, K.orders_view, K.channel_view,
    K.trend_reconciliation, K.growth_changes])
def test_totals_cover_chosen_brands_only(fact, query):
    alone = fact.filter(fact.brand.isin(CHOSEN))
    assert _rows(query(fact, brands=CHOSEN)) == _rows(query(alone))
    assert _rows(query(fact, brands=CHOSEN)) != _rows(query(fact))


def test_movements_concentration_and_health_of_one_brand(fact):
    assert {r.brand for r in K.brand_movements(fact, brands=["duna"]).collect()} == {"duna"}
    assert {r.positive_brands for r in K.brand_concentration(fact, ["duna"]).collect()} == {1}
    risks = (K.cancel_risks(fact, brands=["duna"]).count()
             + K.channel_signals(fact, brands=["duna"]).filter("signal = 'high_cost'").count())
    assert K.health_status(fact, brands=["duna"]).first().risks == risks


@pytest.mark.parametrize("query", [K.finance_view, K.content_mix, K.brand_shares, K.ads_alerts,
                                   K.gmv_per_mille])
def test_queries_over_daily_loads(tables, query):
    brands = [r[0] for r in tables.active_shops.select("brand").orderBy("brand").limit(2).collect()]
    everything, chosen = query(tables), query(tables, brands=brands)
    of_a_brand = chosen.filter(chosen.brand != K.TOTAL)
    assert _rows(of_a_brand) == _rows(everything.filter(everything.brand.isin(brands)))


def test_quality_of_all_brands_is_the_whole(tables):
    brands = [r[0] for r in tables.active_shops.select("brand").collect()]
    assert K.quality_view(tables, brands=[]).count() == 0
    assert K.quality_view(tables, brands=brands).count() == K.quality_view(tables).count()


def test_brands_are_checked(tables):
    known = tables.active_shops.first().brand
    assert K.parse_brands(tables, None) is None
    assert K.parse_brands(tables, f" {known},{known},") == [known]
    for text in (" , ", f"{known},nobody"):
        with pytest.raises(ValueError):
            K.parse_brands(tables, text)
