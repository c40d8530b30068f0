"""One callable per question, taking ``(spark, root)`` where ``root`` holds the source tables.

Each function reads the tables under ``root`` (see :mod:`vitrine.sources.tables`), builds the lazy
plan of its job and returns the result DataFrame without running it. Parameters keep the defaults of
the underlying job; call the job functions in :mod:`vitrine.plans` directly for other periods,
brands or channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import bazaar as B
from vitrine.plans import buyers as BY
from vitrine.plans import daily_fact as DF
from vitrine.plans import exports as X
from vitrine.plans import feeds as FD
from vitrine.plans import kpis as K
from vitrine.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _f(spark: SparkSession, root: str) -> DataFrame:
    return K.fact_with_brand(_t(spark, root))


# ----------------------------------------------------------------------------- exports and typing

def land_export_files(spark: SparkSession, root: str) -> DataFrame:
    return X.land_export_files(_t(spark, root))


def typed_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return X.typed_order_lines(_t(spark, root))


def typed_shop_stats(spark: SparkSession, root: str) -> DataFrame:
    return X.typed_shop_stats(_t(spark, root))


def typed_ads_rows(spark: SparkSession, root: str) -> DataFrame:
    return X.typed_ads_rows(_t(spark, root))


def ads_report_period(spark: SparkSession, root: str) -> DataFrame:
    return X.ads_report_period(_t(spark, root))


def raw_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return X.raw_rule_counts(_t(spark, root))


def raw_structural_checks(spark: SparkSession, root: str) -> DataFrame:
    return X.raw_structural_checks(_t(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return X.manifest_reconciliation(_t(spark, root))


def typed_preview(spark: SparkSession, root: str) -> DataFrame:
    return X.typed_preview(_t(spark, root))


def export_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return X.export_file_audit(_t(spark, root))


def pii_header_catalog(spark: SparkSession, root: str) -> DataFrame:
    return X.pii_header_catalog(_t(spark, root))


def batch_window(spark: SparkSession, root: str) -> DataFrame:
    return X.batch_window(_t(spark, root))


def raw_row_hash(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.functions.hashing import row_sha256
    lines = _t(spark, root).order_export_lines
    return lines.select("file_id", "source_row_number",
                        row_sha256(lines, exclude=("file_id", "source_row_number"))
                        .alias("row_sha256"))


# ----------------------------------------------------------------------------- channel facts

def channel3_order_daily(spark: SparkSession, root: str) -> DataFrame:
    return B.channel3_order_daily(_t(spark, root))


def shop_stats_net_gmv(spark: SparkSession, root: str) -> DataFrame:
    return B.shop_stats_net_gmv(_t(spark, root))


def hourly_to_day(spark: SparkSession, root: str) -> DataFrame:
    return B.hourly_to_day(_t(spark, root))


def ads_daily_spread(spark: SparkSession, root: str) -> DataFrame:
    return B.ads_daily_spread(_t(spark, root))


def product_month_fact(spark: SparkSession, root: str) -> DataFrame:
    return B.product_month_fact(_t(spark, root))


def dedup_effect(spark: SparkSession, root: str) -> DataFrame:
    return B.dedup_effect(_t(spark, root))


def order_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    return B.order_snapshot_diff(_t(spark, root))


def arrival_order_check(spark: SparkSession, root: str) -> DataFrame:
    return B.arrival_order_check(_t(spark, root))


def video_daily_gmv(spark: SparkSession, root: str) -> DataFrame:
    return FD.video_daily_gmv(_t(spark, root))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return FD.status_transitions(_t(spark, root))


def daily_fact(spark: SparkSession, root: str) -> DataFrame:
    return DF.daily_fact(_t(spark, root))


def fact_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    return DF.fact_quality_checks(_t(spark, root))


# ----------------------------------------------------------------------------- KPI queries

def channel_kpis(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_kpis(_f(spark, root))


def overview(spark: SparkSession, root: str) -> DataFrame:
    return K.overview(_f(spark, root))


def brand_table(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_table(_f(spark, root))


def monthly_brand_gmv(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_brand_gmv(_f(spark, root))


def gmv_trend(spark: SparkSession, root: str) -> DataFrame:
    return K.gmv_trend(_f(spark, root))


def brand_daily_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_daily_rows(_f(spark, root))


def channel_view(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_view(_f(spark, root))


def finance_view(spark: SparkSession, root: str) -> DataFrame:
    return K.finance_view(_t(spark, root))


def quality_view(spark: SparkSession, root: str) -> DataFrame:
    return K.quality_view(_t(spark, root))


def orders_view(spark: SparkSession, root: str) -> DataFrame:
    return K.orders_view(_f(spark, root))


def kpi_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return K.kpi_drilldown(_f(spark, root))


def trend_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return K.trend_reconciliation(_f(spark, root))


def brand_velocity_7d(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_velocity_7d(_f(spark, root))


def brand_matrix(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_matrix(_f(spark, root))


def brand_movements(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_movements(_f(spark, root))


def brand_concentration(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_concentration(_f(spark, root))


def growth_changes(spark: SparkSession, root: str) -> DataFrame:
    return K.growth_changes(_f(spark, root))


def channel_cost_rows(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_cost_rows(_f(spark, root))


def channel_signals(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_signals(_f(spark, root))


def cancel_risks(spark: SparkSession, root: str) -> DataFrame:
    return K.cancel_risks(_f(spark, root))


def health_status(spark: SparkSession, root: str) -> DataFrame:
    return K.health_status(_f(spark, root))


def content_mix(spark: SparkSession, root: str) -> DataFrame:
    return K.content_mix(_t(spark, root))


def brand_shares(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_shares(_t(spark, root))


def ads_alerts(spark: SparkSession, root: str) -> DataFrame:
    return K.ads_alerts(_t(spark, root))


# ----------------------------------------------------------------------------- regional

def _regional(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.regional_daily_rows(_t(spark, root))


def regional_fact_channel3(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.regional_fact_channel3(_t(spark, root))


def regional_fact_channel2(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.regional_fact_channel2(_t(spark, root))


def regional_daily_load(spark: SparkSession, root: str) -> DataFrame:
    return _regional(spark, root)


def region_summary(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.region_summary(_regional(spark, root))


def region_by_state(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.region_by_state(_regional(spark, root))


def region_by_brand_channel(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.region_by_brand_channel(_regional(spark, root), _t(spark, root))


def region_trend(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.region_trend(_regional(spark, root))


def regional_scope(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.regional_scope(_regional(spark, root), _f(spark, root))


def shipping_coverage_class(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.shipping_coverage_class(_t(spark, root))


def join_fanout_audit(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.join_fanout_audit(_t(spark, root))


def orphan_children(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import regional as R
    return R.orphan_children(_t(spark, root))


# ----------------------------------------------------------------------------- products

def pareto_classes(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.pareto_classes(_t(spark, root))


def pareto_summary(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.pareto_summary(_t(spark, root))


def product_list_month(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.product_list_month(_t(spark, root))


def product_list_snapshot(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.product_list_snapshot(_t(spark, root))


def product_list_daily(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.product_list_daily(_t(spark, root))


def top_products_30d(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.top_products_30d(_t(spark, root))


def opportunity_map(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.opportunity_map(_t(spark, root))


def opportunity_top(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.opportunity_top(_t(spark, root))


def top_lists(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.top_lists(_t(spark, root))


def priority_cards(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.priority_cards(_t(spark, root))


def status_signals(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.status_signals(_t(spark, root))


def curve_class_share(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.curve_class_share(_t(spark, root))


def product_invariants(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.product_invariants(_t(spark, root))


def product_source_recon(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.product_source_recon(_t(spark, root))


def plausibility_ratio(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as P
    return P.plausibility_ratio(_t(spark, root))


def product_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Writes the CSV under the session's shared checkpoint folder and returns its rows."""
    from vitrine.plans import products as P
    from vitrine.session import checkpoint_root
    return P.product_csv_export(_t(spark, root), f"{checkpoint_root(spark)}/exports")


# ----------------------------------------------------------------------------- content

def brand_detail_month(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.brand_detail_month(_t(spark, root))


def channel_funnel(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.channel_funnel(_t(spark, root))


def available_months(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.available_months(_t(spark, root))


def top_creators(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.top_creators(_t(spark, root))


def live_sessions_30d(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.live_sessions_30d(_t(spark, root))


def content_daily_14d(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as C
    return C.content_daily_14d(_t(spark, root))


# ----------------------------------------------------------------------------- monitoring

def gmv_cell_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.gmv_cell_reconciliation(_t(spark, root))


def table_integrity(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.table_integrity(_t(spark, root))


def source_checks(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.source_checks(_t(spark, root))


def freshness_health(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.freshness_health(_t(spark, root))


def data_risks(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.data_risks(_t(spark, root))


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.table_fingerprint(_t(spark, root))


def canonical_status(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.canonical_status(_t(spark, root))


def hour_histogram(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.hour_histogram(_t(spark, root))


def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.approx_daily_customers(_t(spark, root))


def customer_value_summary(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.customer_value_summary(_t(spark, root))


# ----------------------------------------------------------------------------- patch and intraday

def fact_column_patch(spark: SparkSession, root: str) -> DataFrame:
    """Channel-3 daily orders patched with the shop statistics' visitors and buyers."""
    from pyspark.sql import functions as F
    from vitrine.operators.publish import patch
    t = _t(spark, root)
    stored = B.channel3_order_daily(t).select(
        "date", "brand", "gmv", "orders", F.lit(None).cast("int").alias("visitors"),
        F.lit(None).cast("int").alias("unique_buyers"))
    source = B.shop_stats_net_gmv(t).select(
        F.col("stat_date").alias("date"), "brand", "visitors",
        F.col("buyers").alias("unique_buyers"))
    return patch(stored, source, ["date", "brand"], ["visitors", "unique_buyers"],
                 keep_stored=["unique_buyers"])


def intraday_pace(spark: SparkSession, root: str) -> DataFrame:
    """Pace of the last closed day from the hourly channel-1 rows (batch form of the stream)."""
    from vitrine.streaming import jobs as S
    t = _t(spark, root)
    hourly = S.hourly_from_orders(S.current_video_orders(t.shop_orders, t.active_shops.select("brand")))
    return S.intraday_pace(hourly)


# ----------------------------------------------------------------------------- executive

def _insights(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    return EX.insights(_t(spark, root))


def insight_pulse(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    return EX.insight_pulse(_insights(spark, root))


def attention_queues(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    return EX.attention_queues(_t(spark, root), _insights(spark, root))


def signal_explanations(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    return EX.signal_explanations(_f(spark, root))


def volume_health(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    return EX.volume_health(_t(spark, root))


def brand_daily_profile(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.brand_daily_profile(_t(spark, root))


def gmv_per_mille(spark: SparkSession, root: str) -> DataFrame:
    return K.gmv_per_mille(_t(spark, root))


def status_drift(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.status_drift(_t(spark, root))


def clock_skew_hint(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.clock_skew_hint(_t(spark, root))


def goal_attainment(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import executive as EX
    t = _t(spark, root)
    return EX.goal_attainment(_f(spark, root), EX.current_goals(t.goals))


# ----------------------------------------------------------------------------- brand scopes and loads

def brand_product_lists(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as M
    return M.brand_product_lists(_t(spark, root))


def product_class_cards(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as M
    return M.product_class_cards(_t(spark, root))


def top_products_month(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as M
    return M.top_products_month(_t(spark, root))


def creator_day_fact(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import content as M
    return M.creator_days(_t(spark, root))


def restatement_lag(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.restatement_lag(_t(spark, root))


def calendar_coverage(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import monitoring as M
    return M.calendar_coverage(_t(spark, root))


def product_day_fact(spark: SparkSession, root: str) -> DataFrame:
    from vitrine.plans import products as M
    t = _t(spark, root)
    return M.product_days(t.product_daily, t)


def channel_trend(spark: SparkSession, root: str) -> DataFrame:
    return K.channel_trend(_f(spark, root))


def brand_window_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.brand_window_summary(_f(spark, root))


def product_contribution(spark: SparkSession, root: str) -> DataFrame:
    return B.product_contribution(_t(spark, root))


def buyer_return_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return BY.buyer_return_cohorts(_t(spark, root))


def buyers_any_span(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly and all-time buyers, from the stored table of hourly sketches."""
    t = _t(spark, root)
    return BY.buyers_any_span(t.snapshot("hourly_buyers", lambda: BY.hourly_buyers(t)))
