"""Monitoring and reconciliation jobs: freshness, integrity, source checks, parity, fingerprints,
status mapping and diagnostic histograms.

Checks are written as one aggregate of conditional counts per table (one scan for all rules) and
returned long (one row per check) so a failing check is a row, not a column to look for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, pct, ratio, utc_ts
from vitrine.functions.hashing import table_fingerprint as fingerprint_of
from vitrine.functions.lookups import VIDEO_ELIGIBLE, canonical_status as canonical
from vitrine.operators.diff import except_both, parity
from vitrine.plans import bazaar as B
from vitrine.plans import exports as X
from vitrine.plans import feeds as FD
from vitrine.plans.period import MARCH_2026, Period, calendar_dimension
from vitrine.sources.tables import Tables

H1_2026 = Period.of("2026-01-01", "2026-06-30")
RUN_DATE = dt.date(2026, 7, 1)
BRAND_DAILY_MEASURES = (
    "gmv", "orders", "items_sold", "buyers", "new_buyers", "visitors", "page_views",
    "conversion_rate", "canceled_orders", "returned_orders", "refunded_orders", "problem_rate",
    "delivered_orders", "avg_delivery_hours", "gmv_video", "gmv_live", "gmv_card", "ad_spend",
    "ad_revenue", "ad_impressions", "ad_clicks", "total_settlement", "shipping_cost")


def _long(df: DataFrame, keys: list[str], names: list[str], value: str) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias(value))
                    for n in names])
    return df.select(*keys, F.explode(arr).alias("_c")).select(*keys, "_c.check", f"_c.{value}")


# ----------------------------------------------------------------------------- reconciliation


def gmv_cell_reconciliation(t: Tables, fact: DataFrame | None = None) -> DataFrame:
    """Reference GMV grid (sources) against the candidate (daily fact) per channel, brand, month,
    with per-channel and grand-total rows (rollup)."""
    from vitrine.plans.kpis import fact_with_brand
    month = F.date_format(F.col("d"), "yyyy-MM")
    loads = FD.latest_daily_loads(t, active_only=False, marketplaces=(1, 2), columns=()).select(
        "marketplace_id", "brand", F.col("ref_date").alias("d"), "gmv")
    c3 = B.channel3_order_daily(t).select(F.lit(3).alias("marketplace_id"), "brand",
                                          F.col("date").alias("d"), "gmv")
    ref = (loads.unionByName(c3).groupBy("marketplace_id", "brand", month.alias("month"))
           .agg(F.sum("gmv").alias("reference")))
    cand = (fact_with_brand(t, fact).select("marketplace_id", "brand", F.col("date").alias("d"), "gmv")
            .groupBy("marketplace_id", "brand", month.alias("month"))
            .agg(F.sum("gmv").alias("candidate")))
    cells = ref.join(cand, ["marketplace_id", "brand", "month"], "full_outer").select(
        "marketplace_id", "brand", "month", "reference", "candidate",
        (F.coalesce(F.col("candidate"), F.lit(0)) - F.coalesce(F.col("reference"), F.lit(0)))
        .alias("diff"),
        F.when(F.col("reference").isNull(), F.lit("reference"))
        .when(F.col("candidate").isNull(), F.lit("candidate")).alias("missing"))
    rolled = cells.rollup("marketplace_id").agg(
        F.sum("reference").alias("reference"), F.sum("candidate").alias("candidate"),
        F.sum("diff").alias("diff"), F.sum(F.abs("diff")).alias("abs_error"),
        F.grouping("marketplace_id").alias("_g"))
    totals = rolled.select(
        F.when(F.col("_g") == 0, F.col("marketplace_id")).alias("marketplace_id"),
        F.lit("ALL").alias("brand"), F.lit("ALL").alias("month"), "reference", "candidate", "diff",
        "abs_error", F.lit(None).cast("string").alias("missing"))
    out = cells.withColumn("abs_error", F.abs("diff")).unionByName(totals)
    return out.select(
        F.col("marketplace_id").cast("int"), "brand", "month",
        F.col("reference").cast("decimal(24,2)"), F.col("candidate").cast("decimal(24,2)"),
        F.col("diff").cast("decimal(24,2)"), pct("diff", "reference").alias("pct"),
        F.col("abs_error").cast("decimal(24,2)"), "missing")


def month_lag(source: DataFrame, served: DataFrame) -> DataFrame:
    """Source months against served months per brand: missing, extra, stale or ok."""
    def per_month(df: DataFrame, rows: str, last: str) -> DataFrame:
        return df.groupBy("brand", F.trunc("ref_date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias(rows), F.max("loaded_at").alias(last))

    s = per_month(source, "source_rows", "_s_last")
    v = per_month(served, "served_rows", "_v_last")
    j = s.join(v, ["brand", "month"], "full_outer")
    status = (F.when(F.col("served_rows").isNull(), F.lit("missing"))
              .when(F.col("source_rows").isNull(), F.lit("extra"))
              .when(F.col("_s_last") > F.col("_v_last"), F.lit("stale"))
              .otherwise(F.lit("ok")))
    return j.select("brand", "month", F.coalesce("source_rows", F.lit(0)).cast("long")
                    .alias("source_rows"),
                    F.coalesce("served_rows", F.lit(0)).cast("long").alias("served_rows"),
                    status.alias("status"))


def served_copy_difference(source: DataFrame, served: DataFrame) -> DataFrame:
    cols = ["date", "loja_id", "marketplace_id", "gmv", "orders", "visitors", "ad_spend"]
    return except_both(source, served, cols, "source_only", "served_only")


def aggregate_parity(source: DataFrame, served: DataFrame) -> DataFrame:
    metrics = {"rows": F.count(F.lit(1)), "gmv": F.sum("gmv"), "orders": F.sum("orders"),
               "ad_spend": F.sum("ad_spend"), "min_date": F.min("date"),
               "max_date": F.max("date")}
    return parity(source, served, ["marketplace_id", "loja_id"], metrics,
                  "source_value", "served_value")


# ----------------------------------------------------------------------------- integrity


def table_integrity(t: Tables, run_date: dt.date = RUN_DATE) -> DataFrame:
    specs = (("brand_daily", ["ref_date", "marketplace_id", "brand"]),
             ("product_daily", ["ref_date", "product_id"]),
             ("creator_daily", ["ref_date", "brand", "creator_handle", "content_type"]))
    out = None
    for name, key in specs:
        df = t.read(name)
        base = df.agg(F.count(F.lit(1)).alias("rows"),
                      count_if(F.col("ref_date").isNull()).alias("null_dates"),
                      count_if(F.col("ref_date") >= F.lit(run_date)).alias("future_dates"),
                      F.min("ref_date").alias("min_date"), F.max("ref_date").alias("max_date"),
                      F.lit(1).alias("_k"))
        dups = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                .agg(F.count(F.lit(1)).alias("duplicate_keys"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_rows"), F.lit(1).alias("_k")))
        row = base.join(dups, "_k").select(
            F.lit(name).alias("table_name"), F.col("rows").cast("long"),
            F.col("duplicate_keys").cast("long"), F.col("duplicate_rows").cast("long"),
            F.col("null_dates").cast("long"), F.col("future_dates").cast("long"),
            "min_date", "max_date")
        out = row if out is None else out.unionByName(row)
    return out


SOURCE_CHECKS = ("required_null", "nan", "negative", "foreign_brand", "out_of_window",
                 "missing_day")
BLOCKING_SOURCE_CHECKS = ("required_null", "nan", "negative", "out_of_window")


def source_checks(t: Tables, p: Period = H1_2026, marketplaces: tuple[int, ...] = (1, 2)
                  ) -> DataFrame:
    """Source checks on daily source rows before publishing a window, per channel."""
    bd = t.brand_daily.filter(F.col("marketplace_id").isin(*marketplaces))
    active = t.active_shops.select("brand", F.lit(True).alias("_active"))
    rows = bd.join(F.broadcast(active), "brand", "left")
    nan = F.greatest(*[F.coalesce(F.isnan(F.col(c)), F.lit(False))
                       for c in ("conversion_rate", "problem_rate", "avg_delivery_hours")])
    neg = F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in BRAND_DAILY_MEASURES])
    flags = rows.groupBy("marketplace_id").agg(
        count_if(F.col("gmv").isNull() | F.col("orders").isNull()).alias("required_null"),
        count_if(nan).alias("nan"), count_if(neg).alias("negative"),
        count_if(F.col("_active").isNull()).alias("foreign_brand"),
        count_if(~F.col("ref_date").between(F.lit(p.start), F.lit(p.end))).alias("out_of_window"))
    # Expected (brand, day, channel) keys: each active brand's days, generated per brand row.
    expected = (t.active_shops.select("brand", F.explode(F.sequence(F.lit(p.start), F.lit(p.end)))
                                      .alias("ref_date"))
                .select("brand", "ref_date",
                        F.explode(F.array(*[F.lit(m) for m in marketplaces])).alias("marketplace_id")))
    missing = (expected.join(bd.select("brand", "ref_date", "marketplace_id").distinct(),
                             ["brand", "ref_date", "marketplace_id"], "left_anti")
               .groupBy("marketplace_id").agg(F.count(F.lit(1)).alias("missing_day")))
    channels = expected.select("marketplace_id").distinct()
    j = (channels.join(flags, "marketplace_id", "left").join(missing, "marketplace_id", "left")
         .na.fill(0, list(SOURCE_CHECKS)))
    return _long(j, ["marketplace_id"], list(SOURCE_CHECKS), "count")


def freshness_health(t: Tables, now: str = "2026-07-01T12:00:00Z", max_hours: float = 48.0
                     ) -> DataFrame:
    """Last load, hours since, newest data date and stale flags per expected source."""
    def source(name: str, critical: bool, df: DataFrame, load_col: str,
               date_col: str | None) -> DataFrame:
        return df.agg(
            F.max(load_col).cast("timestamp").alias("last_loaded"),
            (F.max(date_col) if date_col else F.lit(None).cast("date")).alias("max_data_date"),
            F.count(F.lit(1)).alias("_rows")).select(
            F.lit(name).alias("source"), F.lit(critical).alias("critical"), "last_loaded",
            "max_data_date", "_rows")

    bd, ef = t.brand_daily, t.export_files
    parts = [
        source("video_daily", True, bd.filter(F.col("marketplace_id") == 1), "loaded_at",
               "ref_date"),
        source("classic_daily", True, bd.filter(F.col("marketplace_id") == 2), "loaded_at",
               "ref_date"),
        source("video_products", True, t.product_daily, "loaded_at", "ref_date"),
        source("bazaar_orders", False, ef.filter(F.col("source_type") == "orders"), "uploaded_at",
               None),
        source("bazaar_stats", False, ef.filter(F.col("source_type") == "shop_stats"),
               "uploaded_at", None),
        source("bazaar_ads", False, ef.filter(F.col("source_type") == "ads"), "uploaded_at", None),
        source("classic_costs", False, t.shipment_costs, "loaded_at", None),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    now_ts = utc_ts(now)
    hours = (F.unix_micros(now_ts) - F.unix_micros(F.col("last_loaded"))) / F.lit(3.6e9)
    now_date = F.to_date(now_ts)
    stale = ((F.col("_rows") == 0) | F.coalesce(hours > max_hours, F.lit(True))
             | F.coalesce(F.col("max_data_date") > now_date, F.lit(False)))
    rows = u.select("source", "critical", "last_loaded", hours.alias("hours_since"),
                    "max_data_date", stale.alias("stale"))
    overall = rows.agg(F.max("stale").alias("stale"),
                       F.max(F.col("critical") & F.col("stale")).alias("critical")).select(
        F.lit("overall").alias("source"), "critical", F.lit(None).cast("timestamp").alias(
            "last_loaded"), F.lit(None).cast("double").alias("hours_since"),
        F.lit(None).cast("date").alias("max_data_date"), "stale")
    return rows.unionByName(overall).withColumn("ok", ~F.col("stale"))


def data_risks(t: Tables, today: dt.date = RUN_DATE, max_age_days: int = 3,
               p: Period = MARCH_2026) -> DataFrame:
    """Data-confidence risks: low regional coverage, stale sources, channels with no data."""
    return measured_data_risks(t, today, max_age_days, p).drop("magnitude")


def measured_data_risks(t: Tables, today: dt.date = RUN_DATE, max_age_days: int = 3,
                        p: Period = MARCH_2026) -> DataFrame:
    """Data risks with their distance from the limit: percentage points of coverage missing, or days
    beyond the allowed age. A channel without data has no limit to measure from (0)."""
    from vitrine.plans import kpis as K
    from vitrine.plans import regional as R
    r = R.regional_daily_rows(t)
    cov = None
    for mp in (2, 3):
        s = R.region_summary(r, p, (mp,)).filter(F.col("level").isin("low", "partial"))
        s = s.select(F.lit("low_coverage").alias("risk"), F.lit(str(mp)).alias("subject"),
                     (F.lit(R.LEVEL_OK) - F.col("uf_fill_pct")).cast("double").alias("magnitude"))
        cov = s if cov is None else cov.unionByName(s)
    fresh = freshness_health(t).filter(F.col("source") != "overall")
    last_day = F.coalesce(F.col("max_data_date"), F.to_date("last_loaded"))
    stale = fresh.filter(last_day < F.lit(today - dt.timedelta(days=max_age_days))).select(
        F.lit("stale").alias("risk"), F.col("source").alias("subject"),
        (F.date_diff(F.lit(today), last_day) - max_age_days).cast("double").alias("magnitude"))
    no_data = (K.channel_signals(K.period_totals(t, p), p).filter(F.col("signal") == "no_data")
               .select(F.lit("no_data").alias("risk"),
                       F.concat_ws("/", "brand", F.col("marketplace_id").cast("string"))
                       .alias("subject"), F.lit(0.0).alias("magnitude")))
    return cov.unionByName(stale).unionByName(no_data)


def table_fingerprint(t: Tables) -> DataFrame:
    cols = ["item_id", "brand", "title", "price", "gross_revenue", "units_sold", "ad_spend"]
    return fingerprint_of(t.listing_snapshot, cols, ["gross_revenue", "ad_spend"])


# ----------------------------------------------------------------------------- statuses and hours


def canonical_status(t: Tables) -> DataFrame:
    """Raw order statuses per channel with their canonical status and order counts."""
    feed = FD.latest_order_versions(t.shop_orders.filter(F.col("marketplace_id").isin(1, 2)),
                                    ("marketplace_id", "order_id")).select(
        "marketplace_id", F.col("order_status").alias("raw_status"))
    bazaar = B.orders_of(t).select(
        F.lit(3).alias("marketplace_id"), F.col("status").alias("raw_status"))
    u = feed.unionByName(bazaar)
    return u.groupBy("marketplace_id", "raw_status").agg(
        F.count(F.lit(1)).cast("long").alias("orders")).select(
        "marketplace_id", "raw_status", canonical("marketplace_id", "raw_status").alias("canonical"),
        "orders")


def hour_histogram(t: Tables) -> DataFrame:
    """Orders of every brand per hour of creation (0–23) and channel, with each hour's share; hours
    and channels without orders included."""
    feed = FD.latest_order_versions(t.shop_orders.filter(F.col("marketplace_id").isin(1, 2)),
                                    ("marketplace_id", "brand", "order_id"))
    a = feed.select("marketplace_id", F.hour("created_at").alias("hour"))
    b = B.orders_of(t).select(F.lit(3).alias("marketplace_id"),
                              F.hour("created_at").alias("hour"))
    counts = a.unionByName(b).groupBy("marketplace_id", "hour").agg(F.count(F.lit(1)).alias("n"))
    grid = (t.spark.range(1, 4).select(F.col("id").cast("int").alias("marketplace_id"))
            .select("marketplace_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")))
    j = grid.join(counts, ["marketplace_id", "hour"], "left").withColumn(
        "orders", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    total = j.groupBy("marketplace_id").agg(F.sum("orders").alias("_t"))
    return j.join(total, "marketplace_id").select(
        "marketplace_id", F.col("hour").cast("int"), "orders",
        ratio("orders", "_t").alias("share"))


# ----------------------------------------------------------------------------- customers


def paying_orders(t: Tables) -> DataFrame:
    """Current versions of paying channel-1/2 orders of active shops' brands."""
    o = t.shop_orders.filter(F.col("marketplace_id").isin(1, 2))
    cur = FD.in_scope(FD.latest_order_versions(o, ("marketplace_id", "order_id")), t)
    paying = (((F.col("marketplace_id") == 1) & F.col("order_status").isin(*VIDEO_ELIGIBLE))
              | ((F.col("marketplace_id") == 2) & (F.col("order_status") == "paid")))
    return cur.filter(paying)


def approx_daily_customers(t: Tables, rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Distinct paying customers per channel, brand and day: HyperLogLog++ sketches, with an exact
    count for small groups (where a sketch's absolute error would show)."""
    o = paying_orders(t).withColumn("date", F.to_date("created_at"))
    key = ["marketplace_id", "brand", "date"]
    approx = o.groupBy(*key).agg(F.count(F.lit(1)).cast("long").alias("orders"),
                                 F.approx_count_distinct("buyer_id", rsd).alias("_approx"))
    small = approx.filter(F.col("_approx") <= exact_below).select(*key)
    exact = (o.join(small, key, "left_semi").filter(F.col("buyer_id").isNotNull())
             .select(*key, "buyer_id").distinct().groupBy(*key)
             .agg(F.count(F.lit(1)).alias("_exact")))
    j = approx.join(exact, key, "left")
    small_flag = F.col("_approx") <= exact_below
    value = F.when(small_flag, F.coalesce(F.col("_exact"), F.lit(0))).otherwise(F.col("_approx"))
    return j.select(*key, "orders", value.cast("long").alias("customers_approx"))


def customer_value_summary(t: Tables) -> DataFrame:
    """Channel-2 customer value per brand: customers, repeat buyers, orders and value per customer."""
    o = (FD.in_scope(FD.latest_order_versions(t.shop_orders.filter(F.col("marketplace_id") == 2),
                                              ("brand", "order_id")), t)
         .filter((F.col("order_status") == "paid") & F.col("buyer_id").isNotNull()))
    per_buyer = o.groupBy("brand", "buyer_id").agg(F.count(F.lit(1)).alias("n"),
                                                   F.sum("total_amount").alias("v"))
    g = per_buyer.groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("n").cast("long").alias("orders"),
        F.sum("v").cast("decimal(28,2)").alias("gmv"),
        count_if(F.col("n") >= 2).cast("long").alias("repeat_customers"))
    return g.select("brand", "customers", "orders", "gmv", "repeat_customers",
                    pct("repeat_customers", "customers").alias("repeat_rate_pct"),
                    (F.col("orders") / F.col("customers")).alias("orders_per_customer"),
                    (F.col("gmv").cast("double") / F.col("customers")).alias("lifetime_value"))


# DuckDB statement of the table integrity report (tables as views); a test compares it with
# table_integrity.
TABLE_INTEGRITY_SQL = """
with specs as (
  select 'brand_daily' as table_name, ref_date, [cast(ref_date as varchar),
         cast(marketplace_id as varchar), brand] as k from brand_daily
  union all
  select 'product_daily', ref_date, [cast(ref_date as varchar), cast(product_id as varchar)]
  from product_daily
  union all
  select 'creator_daily', ref_date, [cast(ref_date as varchar), brand, creator_handle, content_type]
  from creator_daily
), dups as (
  select table_name, count(*) as duplicate_keys, sum(n) as duplicate_rows
  from (select table_name, k, count(*) as n from specs group by all having count(*) > 1)
  group by table_name
)
select s.table_name, count(*) as rows, coalesce(max(d.duplicate_keys), 0) as duplicate_keys,
  coalesce(max(d.duplicate_rows), 0) as duplicate_rows,
  count(*) filter (where ref_date is null) as null_dates,
  count(*) filter (where ref_date >= date '2026-07-01') as future_dates,
  min(ref_date) as min_date, max(ref_date) as max_date
from specs s left join dups d on d.table_name = s.table_name
group by s.table_name
"""


def brand_daily_profile(t: Tables) -> DataFrame:
    """Quality profile of the daily source per channel and brand (latest loads): days with rows,
    date range, missing days inside the range, null GMV, null orders and zero-visitor days."""
    b = FD.latest_daily_loads(t, active_only=False, columns=("visitors",))
    g = b.groupBy("marketplace_id", "brand").agg(
        F.count(F.lit(1)).cast("long").alias("days"), F.min("ref_date").alias("first_date"),
        F.max("ref_date").alias("last_date"),
        count_if(F.col("gmv").isNull()).cast("long").alias("null_gmv"),
        count_if(F.col("orders").isNull()).cast("long").alias("null_orders"),
        count_if(F.col("visitors") == 0).cast("long").alias("zero_visitor_days"))
    span = F.datediff("last_date", "first_date") + 1
    return g.select("marketplace_id", "brand", "days", "first_date", "last_date",
                    (span - F.col("days")).cast("long").alias("missing_days"), "null_gmv",
                    "null_orders", "zero_visitor_days")


def status_drift(t: Tables, stored: DataFrame | None = None) -> DataFrame:
    """Raw versus typed order status on shared (file, row) keys, per brand: lines whose typed status
    differs from the trimmed raw text, and raw lines of typed files that have no typed row.
    ``stored`` is the typed table that readers use; without it the lines are typed anew."""
    raw = t.order_export_lines.select("file_id", "source_row_number", "brand",
                                      F.trim("order_status").alias("raw_status"))
    typed = (X.typed_order_lines(t) if stored is None else stored).select(
        "file_id", "source_row_number", F.col("order_status").alias("typed_status"))
    typed_files = typed.select("file_id").distinct()
    shared = raw.join(typed, ["file_id", "source_row_number"])
    drift = shared.filter(~F.col("raw_status").eqNullSafe(F.col("typed_status"))).groupBy(
        "brand").agg(F.count(F.lit(1)).alias("drifted"))
    untyped = (raw.join(typed_files, "file_id", "left_semi")
               .join(typed, ["file_id", "source_row_number"], "left_anti")
               .groupBy("brand").agg(F.count(F.lit(1)).alias("untyped")))
    shared_n = shared.groupBy("brand").agg(F.count(F.lit(1)).alias("shared"))
    j = shared_n.join(drift, "brand", "full_outer").join(untyped, "brand", "full_outer")
    return j.select("brand", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                               for c in ("shared", "drifted", "untyped")])


BUSINESS_TIME_ZONE = "America/Sao_Paulo"


def clock_skew_hint(t: Tables, now: str = "2026-07-01T12:00:00Z") -> DataFrame:
    """Which clock a feed's naive timestamps follow: per channel, the newest ``updated_at`` of the
    order feed against "now" on the UTC clock and on the business clock; the smaller gap wins.
    Only meaningful for feeds that are being loaded continuously."""
    now_ts = utc_ts(now)
    utc_wall = F.to_utc_timestamp(now_ts, "UTC").cast("timestamp_ntz")
    local_wall = F.from_utc_timestamp(now_ts, BUSINESS_TIME_ZONE).cast("timestamp_ntz")
    g = t.shop_orders.groupBy("marketplace_id").agg(F.max("updated_at").alias("max_timestamp"))

    def gap(wall):
        return F.abs(F.unix_micros(wall.cast("timestamp"))
                     - F.unix_micros(F.col("max_timestamp").cast("timestamp"))) / F.lit(1e6)

    return g.select("marketplace_id", "max_timestamp",
                    gap(utc_wall).alias("gap_to_utc_seconds"),
                    gap(local_wall).alias("gap_to_business_seconds")).withColumn(
        "most_likely", F.when(F.col("gap_to_business_seconds") < F.col("gap_to_utc_seconds"),
                              F.lit("business")).otherwise(F.lit("utc")))

CUSTOMER_VALUE_SUMMARY_SQL = """
with o as (
  select * from shop_orders where marketplace_id = 2
  qualify row_number() over (partition by brand, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), p as (
  select * from o where order_status = 'paid' and buyer_id is not null
    and brand in (select brand_key from shops where active)
), b as (select brand, buyer_id, count(*) as n, sum(total_amount) as v from p group by all)
select brand, count(*) as customers, sum(n) as orders, sum(v) as gmv,
  count(*) filter (where n >= 2) as repeat_customers,
  100.0 * count(*) filter (where n >= 2) / count(*) as repeat_rate_pct,
  sum(n) / count(*) as orders_per_customer, cast(sum(v) as double) / count(*) as lifetime_value
from b group by brand
"""

SOURCE_CHECKS_SQL = """
with b as (
  select *, brand in (select brand_key from shops where active) as active from brand_daily
  where marketplace_id in (1, 2)
), f as (
  select marketplace_id,
    count(*) filter (where gmv is null or orders is null) as required_null,
    count(*) filter (where isnan(conversion_rate) or isnan(problem_rate)
                     or isnan(avg_delivery_hours)) as nan,
    count(*) filter (where gmv < 0 or orders < 0 or items_sold < 0 or buyers < 0 or new_buyers < 0
      or visitors < 0 or page_views < 0 or conversion_rate < 0 or canceled_orders < 0
      or returned_orders < 0 or refunded_orders < 0 or problem_rate < 0 or delivered_orders < 0
      or avg_delivery_hours < 0 or gmv_video < 0 or gmv_live < 0 or gmv_card < 0 or ad_spend < 0
      or ad_revenue < 0 or ad_impressions < 0 or ad_clicks < 0 or total_settlement < 0
      or shipping_cost < 0) as negative,
    count(*) filter (where not active) as foreign_brand,
    count(*) filter (where ref_date not between date '2026-01-01' and date '2026-06-30')
      as out_of_window
  from b group by marketplace_id
), e as (
  select s.brand_key as brand, cast(d as date) as ref_date, mp.marketplace_id
  from shops s, generate_series(date '2026-01-01', date '2026-06-30', interval 1 day) g(d),
       (values (1), (2)) mp(marketplace_id)
  where s.active
), miss as (
  select marketplace_id, count(*) as missing_day from e
  where not exists (select 1 from brand_daily b where b.brand = e.brand
                    and b.ref_date = e.ref_date and b.marketplace_id = e.marketplace_id)
  group by marketplace_id
), ch as (select * from (values (1), (2)) c(marketplace_id))
select ch.marketplace_id, k.name as "check",
  coalesce(case k.name when 'required_null' then f.required_null when 'nan' then f.nan
    when 'negative' then f.negative when 'foreign_brand' then f.foreign_brand
    when 'out_of_window' then f.out_of_window else miss.missing_day end, 0) as count
from ch left join f using (marketplace_id) left join miss using (marketplace_id),
  (values ('required_null'), ('nan'), ('negative'), ('foreign_brand'), ('out_of_window'),
          ('missing_day')) k(name)
"""


# ----------------------------------------------------------------------------- loads over time


def restatement_lag(t: Tables) -> DataFrame:
    """How late daily GMV still changes: restatements per channel by days between the day itself and
    the load that changed it, with the share of all changes up to that lag. A missing GMV counts as
    0 in the size of a change."""
    loads = (t.brand_daily.select("ref_date", "marketplace_id", "brand", "gmv", "loaded_at")
             .join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi"))
    of_day = Window.partitionBy("ref_date", "marketplace_id", "brand").orderBy(
        F.col("loaded_at").asc(), F.col("gmv").asc_nulls_first())
    before = F.lag("gmv").over(of_day)
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    change = F.abs(F.coalesce("gmv", F.lit(0)) - F.coalesce("_before", F.lit(0)))
    changed = (loads.withColumn("_before", before).withColumn("_n", F.row_number().over(of_day))
               .filter((F.col("_n") > 1) & ~F.col("gmv").eqNullSafe(F.col("_before"))))
    lags = changed.groupBy("marketplace_id",
                           F.date_diff(loaded_on, F.col("ref_date")).alias("lag_days")).agg(
        F.count(F.lit(1)).alias("restatements"), F.sum(change).alias("abs_change"))
    channel = Window.partitionBy("marketplace_id")
    upto = channel.orderBy("lag_days").rowsBetween(Window.unboundedPreceding, 0)
    return lags.select("marketplace_id", "lag_days", "restatements",
                       F.col("abs_change").cast("decimal(28,2)").alias("abs_change"),
                       pct(F.sum("abs_change").over(upto), F.sum("abs_change").over(channel))
                       .alias("covered_pct"))


def calendar_coverage(t: Tables, start: str = "2024-01-01", end: str = "2027-12-31") -> DataFrame:
    """Every day from ``start`` to ``end`` with its week, month and quarter, and how many active
    brands have a channel-1 and a channel-2 load for it (0 shows a gap)."""
    loaded = (t.brand_daily.select("ref_date", "brand", "marketplace_id")
              .join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi").distinct()
              .groupBy(F.col("ref_date").alias("date"))
              .agg(*[count_if(F.col("marketplace_id") == m).alias(f"_ch{m}") for m in (1, 2)]))
    return calendar_dimension(t.spark, start, end).join(loaded, "date", "left").select(
        "date", "iso_week", "quarter", (F.weekday("date") + 1).alias("weekday"), "week_start",
        "month_start", "month_end", F.dayofmonth("month_end").alias("days_in_month"), "is_weekend",
        *[F.coalesce(f"_ch{m}", F.lit(0)).cast("long").alias(f"brands_ch{m}") for m in (1, 2)])


RESTATEMENT_LAG_SQL = """
with r as (
  select *, row_number() over w as n, lag(gmv) over w as before from brand_daily
  where brand in (select brand_key from shops where active)
  window w as (partition by ref_date, marketplace_id, brand
               order by loaded_at nulls first, gmv nulls first)
), g as (
  select marketplace_id, date_diff('day', ref_date,
      date '1970-01-01' + cast(floor(epoch(loaded_at) / 86400) as integer)) as lag_days,
    count(*) as n, sum(abs(coalesce(gmv, 0) - coalesce(before, 0))) as change
  from r where n > 1 and gmv is distinct from before group by all
)
select marketplace_id, lag_days, n, change,
  100.0 * sum(change) over (partition by marketplace_id order by lag_days)
    / nullif(sum(change) over (partition by marketplace_id), 0)
from g
"""

CALENDAR_COVERAGE_SQL = """
with d as (
  select cast(d as date) as date
  from generate_series(timestamp '2024-01-01', timestamp '2027-12-31', interval 1 day) as s(d)
), b as (
  select ref_date, count(distinct brand) filter (where marketplace_id = 1) as c1,
         count(distinct brand) filter (where marketplace_id = 2) as c2
  from brand_daily where brand in (select brand_key from shops where active) group by all
)
select date, weekofyear(date), quarter(date), isodow(date), cast(date_trunc('week', date) as date),
  cast(date_trunc('month', date) as date), last_day(date), day(last_day(date)), isodow(date) > 5,
  coalesce(c1, 0), coalesce(c2, 0)
from d left join b on b.ref_date = d.date
"""
