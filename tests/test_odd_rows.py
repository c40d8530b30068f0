"""Core jobs over the odd table set (nulls, repeated rows, repeated keys): they run, keep their
keys unique and never turn a missing value into a number."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vitrine import entrypoints as E

KEYED = {
    "typed_order_lines": ["file_id", "source_row_number"],
    "channel3_order_daily": ["date", "brand"],
    "daily_fact": ["date", "loja_id", "marketplace_id"],
    "product_month_fact": ["ref_month", "brand", "sku_ref_key", "product_name"],
    "regional_daily_load": ["date", "marketplace_id", "loja_id", "uf"],
    "video_daily_gmv": ["date", "brand"],
    "shop_stats_net_gmv": ["brand", "stat_date"],
    "ads_daily_spread": ["brand", "date"],
    "hourly_to_day": ["file_id", "stat_date"],
    "land_export_files": ["file_id"],
    "channel_kpis": ["marketplace_id"],
    "brand_table": ["brand"],
    "pareto_classes": ["brand", "sku_ref_key", "product_name"],
    "region_by_state": ["uf"],
    "canonical_status": ["marketplace_id", "raw_status"],
}


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keys_unique_on_odd_rows(spark, odd, name):
    df = getattr(E, name)(spark, odd)
    key = KEYED[name]
    total = df.count()
    distinct = df.select(*key).distinct().count()
    assert total == distinct


def test_missing_money_stays_missing(spark, odd):
    fact = E.daily_fact(spark, odd)
    # channel 3 has no settlement source: it must be null, never 0
    assert fact.filter((F.col("marketplace_id") == 3)
                       & F.col("total_settlement").isNotNull()).count() == 0
    assert fact.filter(F.col("visitors") == 0).count() == 0
    assert fact.filter(F.col("conversion_rate") == 0).count() == 0
