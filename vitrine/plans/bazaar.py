"""Channel-3 (bazaar) facts built from the typed exports.

The same order recurs in later, overlapping order files with a newer status or restated money. The
*winning file* of an order is its largest file id; all of that file's lines for the order are kept
(a line missing from the newest file is gone). Lines then collapse to one order: order-level fields
(status, amount, dates, place) take their maximum, line-level fields (quantity, fees) are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, is_canceled, money_ratio, pct
from vitrine.functions.lookups import BAZAAR_CANCELED, BAZAAR_COMPLETED
from vitrine.operators.dedup import latest_per_key, winning_file_lines
from vitrine.plans import exports as X
from vitrine.sources.tables import Tables


def bazaar_orders(typed_lines: DataFrame) -> DataFrame:
    """One row per (brand, order_id) from its winning file's lines."""
    lines = winning_file_lines(typed_lines)
    fees = (F.coalesce(F.col("commission_fee_net"), F.lit(0))
            + F.coalesce(F.col("service_fee_net"), F.lit(0)))
    o = lines.groupBy("brand", "order_id").agg(
        F.max("order_created_at").alias("created_at"),
        F.max("order_amount").alias("amount"),
        F.max("order_status").alias("status"),
        F.max(F.col("return_status").isNotNull()).alias("returned"),
        F.sum("quantity").alias("units"),
        F.sum(fees).alias("fees"),
        F.max("delivery_state").alias("state"),
        F.max("buyer_paid_shipping").alias("buyer_paid_shipping"),
        F.max("estimated_shipping").alias("estimated_shipping"),
        F.max("reverse_shipping").alias("reverse_shipping"),
        F.max("file_id").alias("file_id"))
    return (o.withColumn("date", F.to_date("created_at"))
            .withColumn("canceled", is_canceled("status")))


def channel3_order_daily_from(orders: DataFrame) -> DataFrame:
    live = ~F.col("canceled")
    d = orders.groupBy("date", "brand").agg(
        F.sum(F.when(live, F.col("amount"))).cast("decimal(24,2)").alias("gmv"),
        count_if(live).cast("long").alias("orders"),
        F.sum(F.when(live, F.col("units"))).cast("long").alias("units_sold"),
        count_if(F.col("canceled")).cast("long").alias("canceled_orders"),
        count_if(F.col("returned")).cast("long").alias("returned_orders"),
        F.sum(F.when(live, F.col("fees"))).cast("decimal(24,2)").alias("total_fees"))
    return d.filter(F.col("orders") > 0).select(
        "date", "brand", "gmv", "orders", "units_sold",
        money_ratio("gmv", "orders").alias("avg_ticket"),
        "canceled_orders", "returned_orders", "total_fees")


def orders_of(t: Tables) -> DataFrame:
    """Winning-file channel-3 orders of the typed lines (a session snapshot)."""
    return t.snapshot("bazaar_orders", lambda: bazaar_orders(X.typed_order_lines(t)))


def channel3_order_daily(t: Tables) -> DataFrame:
    """Daily commercial metrics per brand from winning-file orders (days with a live order)."""
    return channel3_order_daily_from(orders_of(t))


def shop_stats_net_gmv(t: Tables) -> DataFrame:
    """Daily net sales from shop statistics; the largest file id wins a (brand, day)."""
    daily = X.typed_shop_stats(t).filter(F.col("row_type") == "daily")
    best = latest_per_key(daily, ["brand", "stat_date"],
                          [F.col("file_id"), F.col("source_row_number")])
    net = (F.col("sales") - F.coalesce(F.col("cancelled_sales"), F.lit(0))
           - F.coalesce(F.col("refunded_sales"), F.lit(0)))
    net = F.when(F.col("sales").isNotNull(), net).cast("decimal(16,2)")
    return best.select("brand", "stat_date", net.alias("net_gmv"),
                       (net < 0).alias("negative"), "visitors", "buyers")


def hourly_to_day(t: Tables) -> DataFrame:
    """Fold 24 hourly rows into their day, with completeness and reconciliation flags."""
    s = X.typed_shop_stats(t)
    additive = ("sales", "cancelled_sales", "refunded_sales", "orders", "visitors")
    hourly = s.filter(F.col("row_type") == "hourly").groupBy("file_id", "stat_date").agg(
        F.first("brand").alias("brand"),
        F.count_distinct("stat_hour").alias("hours"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_h_{c}") for c in additive],
        F.sum("sales").cast("decimal(24,2)").alias("sales_sum"),
        F.sum("orders").cast("long").alias("orders_sum"))
    day_rows = latest_per_key(s.filter(F.col("row_type") == "daily"), ["file_id", "stat_date"],
                              [F.col("source_row_number")])
    day = day_rows.select("file_id", "stat_date", F.lit(True).alias("_has_day"), "buyers",
                          *[F.coalesce(F.col(c), F.lit(0)).alias(f"_d_{c}") for c in additive])
    j = hourly.join(day, ["file_id", "stat_date"], "left")
    complete = (F.col("hours") == 24) & (F.col("_rows") == 24)
    sums_match = F.lit(True)
    for c in additive:
        sums_match = sums_match & (F.col(f"_h_{c}") == F.col(f"_d_{c}"))
    reconciled = complete & F.coalesce(F.col("_has_day"), F.lit(False)) & F.coalesce(sums_match,
                                                                                      F.lit(False))
    return j.select("file_id", "brand", "stat_date", F.col("hours").cast("int"),
                    complete.alias("complete"), reconciled.alias("reconciled"),
                    "sales_sum", "orders_sum", F.col("buyers").cast("int"))


def ads_daily_spread(t: Tables) -> DataFrame:
    """Spread each ads report's period totals evenly over its days; files of a day add up."""
    ads = X.typed_ads_rows(t)
    per_file = ads.groupBy("file_id", "brand", "report_period_start", "report_period_end").agg(
        F.sum(F.coalesce(F.col("expense"), F.lit(0))).alias("expense"),
        F.sum(F.coalesce(F.col("gmv"), F.lit(0))).alias("gmv"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).alias("impressions"),
        F.sum(F.coalesce(F.col("clicks"), F.lit(0))).alias("clicks"))
    days = F.datediff("report_period_end", "report_period_start") + 1
    spread = per_file.select(
        "brand", F.explode(F.sequence("report_period_start", "report_period_end")).alias("date"),
        (F.col("expense") / days).cast("decimal(18,6)").alias("spend"),
        (F.col("gmv") / days).cast("decimal(18,6)").alias("revenue"),
        (F.col("impressions").cast("double") / days).alias("imp"),
        (F.col("clicks").cast("double") / days).alias("clk"))
    d = spread.groupBy("brand", "date").agg(
        F.sum("spend").cast("decimal(28,6)").alias("ad_spend"),
        F.sum("revenue").cast("decimal(28,6)").alias("ad_revenue"),
        F.sum("imp").alias("impressions"), F.sum("clk").alias("clicks"))
    return d.select("brand", "date", "ad_spend", "ad_revenue", "impressions", "clicks",
                    F.when(F.col("ad_spend") != 0, F.col("ad_revenue").cast("double")
                           / F.col("ad_spend").cast("double")).alias("roas"),
                    F.when(F.col("impressions") != 0,
                           F.col("clicks") / F.col("impressions")).alias("ctr"))


# ----------------------------------------------------------------------------- monthly products


def product_month_fact_from(typed_lines: DataFrame) -> DataFrame:
    """Monthly product fact from typed lines that carry ``buyer_username``."""
    lines = winning_file_lines(typed_lines)
    status = F.trim(F.col("order_status"))
    done = status == BAZAAR_COMPLETED
    canc = status == BAZAAR_CANCELED
    keyed = (lines.filter(done | canc)
             .withColumn("ref_month", F.trunc("order_created_at", "month"))
             .withColumn("sku_ref_key", F.coalesce(F.col("sku_ref"), F.lit("")))
             .withColumn("_done", done))
    key = ["ref_month", "brand", "sku_ref_key", "product_name"]
    pos = F.struct("file_id", "source_row_number")
    sub = keyed.groupBy(*key, "sku_ref", "variation_name").agg(
        F.sum(F.when(F.col("_done"), F.col("product_subtotal"))).alias("gmv"),
        F.sum(F.when(F.col("_done"), F.col("quantity"))).alias("units_sold"),
        count_if(F.col("_done")).alias("completed_orders"),
        count_if(~F.col("_done")).alias("canceled_orders"),
        F.count_distinct(F.when(F.col("_done"), F.col("buyer_username"))).alias("unique_buyers"),
        F.min(pos).alias("_first"))
    # Variants of one product are few; their names travel with their first position only.
    agg = sub.groupBy(*key).agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(24,2)").alias("gmv"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        F.sum("completed_orders").cast("long").alias("completed_orders"),
        F.sum("canceled_orders").cast("long").alias("canceled_orders"),
        F.sum("unique_buyers").cast("long").alias("unique_buyers"),
        F.min(F.when(F.col("sku_ref").isNotNull(),
                     F.struct(F.col("_first"), F.col("sku_ref")))).alias("_sku"),
        F.array_sort(F.collect_list(F.when(F.col("variation_name").isNotNull(), F.struct(
            F.col("_first"), F.col("variation_name"))))).alias("_vars"))
    total = F.col("completed_orders") + F.col("canceled_orders")
    return agg.select(
        *key, F.col("_sku.sku_ref").alias("sku_ref"),
        F.when(F.size("_vars") > 0, F.concat_ws("; ", F.array_distinct(
            F.transform("_vars", lambda v: v["variation_name"])))).alias("variation_name"),
        "gmv", "units_sold", "completed_orders", "canceled_orders",
        # Exact decimal quotients rounded half-up, then shown as double.
        F.when(total > 0, F.round(F.col("canceled_orders").cast("decimal(20,0)") * 100 / total, 4))
        .cast("double").alias("cancel_rate_pct"),
        "unique_buyers",
        F.when(F.col("units_sold") != 0, F.round(F.col("gmv") / F.col("units_sold"), 2))
        .cast("double").alias("avg_price"))


def product_month_fact(t: Tables) -> DataFrame:
    """Monthly product fact: completed and canceled lines per product, variants collapsed."""
    return t.snapshot("product_month_fact",
                      lambda: product_month_fact_from(X.typed_order_lines(t, keep_personal=True)))


def product_contribution(t: Tables) -> DataFrame:
    """What the completed lines of each product leave per month after marketplace fees, before product
    cost, ads and affiliates. A missing fee isn't 0: lines without one count in ``gmv`` and
    ``lines_without_fees``, and the other figures cover the rest."""
    fees = F.col("commission_fee_net") + F.col("service_fee_net")  # null unless both are known
    lines = (winning_file_lines(X.typed_order_lines(t))
             .filter(F.trim("order_status") == BAZAAR_COMPLETED)
             .withColumn("ref_month", F.trunc("order_created_at", "month"))
             .withColumn("sku_ref_key", F.coalesce(F.col("sku_ref"), F.lit(""))))
    g = lines.groupBy("ref_month", "brand", "sku_ref_key", "product_name").agg(
        F.sum("product_subtotal").cast("decimal(28,2)").alias("gmv"),
        count_if(fees.isNull()).cast("long").alias("lines_without_fees"),
        F.sum(F.when(fees.isNotNull(), F.col("product_subtotal"))).cast("decimal(28,2)").alias("fee_gmv"),
        F.sum(fees).cast("decimal(28,2)").alias("fees"))
    g = g.withColumn("contribution", (F.col("fee_gmv") - F.col("fees")).cast("decimal(28,2)"))
    return g.withColumn("contribution_pct", pct("contribution", "fee_gmv"))


# DuckDB statement of what products leave after fees; a test compares it with product_contribution.
PRODUCT_CONTRIBUTION_SQL = f"""
with typed as ({X.TYPED_ORDER_LINES_SQL.rstrip().rstrip(";")}), w as (
  select *, max(file_id) over (partition by brand, order_id) as win,
    commission_fee_net + service_fee_net as both_fees
  from typed
), g as (
  select cast(date_trunc('month', order_created_at) as date) as ref_month, brand,
    coalesce(sku_ref, '') as sku_ref_key, product_name, sum(product_subtotal) as gmv,
    count(*) filter (where both_fees is null) as lines_without_fees,
    sum(product_subtotal) filter (where both_fees is not null) as fee_gmv, sum(both_fees) as fees
  from w where file_id = win and order_status = 'Concluído' group by all
)
select *, fee_gmv - fees as contribution,
  100.0 * cast(fee_gmv - fees as double) / nullif(cast(fee_gmv as double), 0) as contribution_pct
from g
"""


# ----------------------------------------------------------------------------- snapshot audits


def dedup_effect(t: Tables) -> DataFrame:
    """Totals per brand before and after keeping each order's winning file."""
    typed = X.typed_order_lines(t)

    def totals(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("brand").agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.count_distinct("order_id").cast("long").alias("orders"),
            F.sum("product_subtotal").cast("decimal(24,2)").alias("subtotal"),
            F.sum("quantity").cast("long").alias("units")).withColumn("stage", F.lit(stage))

    out = totals(typed, "before").unionByName(totals(winning_file_lines(typed), "after"))
    return out.select("brand", "stage", "lines", "orders", "subtotal", "units")


def order_snapshot_diff(t: Tables) -> DataFrame:
    """For orders in two or more files: which signature groups differ between the snapshots.

    The lines are dealt by order once. Those of orders in a single file go before any list of items is
    made, and the groups of an order's files then lie where its lines are."""
    order = Window.partitionBy("brand", "order_id")
    repeated = (X.typed_order_lines(t)
                .withColumn("_first", F.min("file_id").over(order))
                .withColumn("_last", F.max("file_id").over(order)).filter("_first < _last"))
    per_file = repeated.groupBy("brand", "order_id", "file_id").agg(
        F.array_sort(F.collect_list(F.struct("sku_ref", "variation_name", "quantity")))
        .alias("items"),
        F.struct(F.max("order_amount").alias("a"), F.sum("product_subtotal").alias("s"))
        .alias("money"),
        F.struct(F.max("order_status").alias("s"), F.max("return_status").alias("r"))
        .alias("status"),
        F.struct(F.max("order_created_at").alias("d")).alias("dates"),
        F.struct(F.max("delivery_state").alias("p")).alias("place"))
    g = per_file.groupBy("brand", "order_id").agg(
        F.count(F.lit(1)).cast("long").alias("files"),
        *[(~F.min(c).eqNullSafe(F.max(c))).alias(n) for c, n in [
            ("items", "items_differ"), ("money", "money_differs"), ("status", "status_differs"),
            ("dates", "dates_differ"), ("place", "place_differs")]])
    return g.filter(F.col("files") >= 2)


def arrival_order_check(t: Tables) -> DataFrame:
    """File ids versus upload order per brand, and orders whose largest file id is not the latest."""
    files = t.export_files.filter(F.col("source_type") == "orders").select(
        "file_id", "brand", "uploaded_at")
    w = Window.partitionBy("brand").orderBy("uploaded_at", "file_id")
    inv = (files.withColumn("_prev", F.lag("file_id").over(w))
           .groupBy("brand").agg(F.count(F.lit(1)).cast("long").alias("files"),
                                 count_if(F.col("file_id") < F.col("_prev")).cast("long")
                                 .alias("inversions")))
    order_files = (t.order_export_lines.select("brand", "order_id", "file_id").distinct()
                   .join(files.select("file_id", "uploaded_at"), "file_id"))
    per_order = order_files.groupBy("brand", "order_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("file_id").alias("max_id"),
        F.max(F.struct("uploaded_at", "file_id")).alias("latest"))
    multi = per_order.filter(F.col("n") >= 2).groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("multi_file_orders"),
        count_if(F.col("max_id") != F.col("latest.file_id")).cast("long").alias("maxid_not_latest"))
    return inv.join(multi, "brand", "left").select(
        "brand", "files", "inversions",
        F.coalesce("multi_file_orders", F.lit(0)).cast("long").alias("multi_file_orders"),
        F.coalesce("maxid_not_latest", F.lit(0)).cast("long").alias("maxid_not_latest"))


# DuckDB statement of the channel-3 daily metrics from the raw export rows (tables as views): repeat
# files, typing rules, repeated (file, row) keys, winning file and order collapse, written
# independently of the Spark code; a test compares it with channel3_order_daily.
CHANNEL3_ORDER_DAILY_SQL = r"""
with files as (
  select file_id,
         row_number() over (partition by file_sha256, sheet_name
                            order by uploaded_at, file_id) = 1 as is_new
  from export_files
), t as (
  select l.file_id, l.source_row_number, l.brand,
    case when trim(order_id) in ('', '-') then null else trim(order_id) end as oid,
    case when trim(order_status) in ('', '-') then null else trim(order_status) end as st,
    case when trim(return_status) in ('', '-') then null else trim(return_status) end as rs,
    case when trim(order_created) in ('', '-') then null else trim(order_created) end as cr,
    case when trim(quantity) in ('', '-') then null else trim(quantity) end as q,
    case when trim(product_name) in ('', '-') then null else trim(product_name) end as pn,
    [case when trim(product_subtotal) in ('', '-') then null else trim(product_subtotal) end,
     case when trim(order_amount) in ('', '-') then null else trim(order_amount) end,
     case when trim(buyer_paid_shipping) in ('', '-') then null else trim(buyer_paid_shipping) end,
     case when trim(estimated_shipping) in ('', '-') then null else trim(estimated_shipping) end,
     case when trim(reverse_shipping) in ('', '-') then null else trim(reverse_shipping) end,
     case when trim(commission_fee_net) in ('', '-') then null else trim(commission_fee_net) end,
     case when trim(service_fee_net) in ('', '-') then null else trim(service_fee_net) end] as m
  from order_export_lines l join files f on f.file_id = l.file_id and f.is_new
), v as (
  select *,
    list_transform(m, lambda x: case when regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
      then cast(replace(replace(x, '.', ''), ',', '.') as decimal(14,2)) end) as mv,
    case when regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         then try_strptime(cr, '%Y-%m-%d %H:%M') end as created,
    case when regexp_matches(q, '^[0-9]+$') then try_cast(q as integer) end as qty,
    count(*) over (partition by file_id, source_row_number) as key_rows
  from t
), ok as (
  select file_id, brand, oid, st, rs, created, qty, mv[2] as amount,
         coalesce(mv[6], 0) + coalesce(mv[7], 0) as fees
  from v
  where oid is not null and st is not null and created is not null and qty is not null
    and pn is not null and mv[1] is not null and key_rows = 1
    and len(list_filter(list_zip(m, mv), lambda p: p[1] is not null and p[2] is null)) = 0
), w as (
  select *, max(file_id) over (partition by brand, oid) as win from ok
), o as (
  select brand, oid, cast(max(created) as date) as date, max(amount) as amount, max(st) as st,
         bool_or(rs is not null) as returned, sum(qty) as units, sum(fees) as fees,
         lower(max(st)) like '%cancel%' as canceled
  from w where file_id = win group by brand, oid
), d as (
  select date, brand,
    sum(amount) filter (where not canceled) as gmv,
    count(*) filter (where not canceled) as orders,
    sum(units) filter (where not canceled) as units_sold,
    count(*) filter (where canceled) as canceled_orders,
    count(*) filter (where returned) as returned_orders,
    sum(fees) filter (where not canceled) as total_fees
  from o group by date, brand
)
select date, brand, gmv, orders, units_sold,
  case when gmv is not null
       then ((cast(round(gmv * 100) as hugeint) * 2 + orders) // (2 * orders)) / 100.0 end
    as avg_ticket,
  canceled_orders, returned_orders, total_fees
from d where orders > 0
"""


# DuckDB statement of the monthly product fact from the raw export rows (tables as views),
# written independently of the Spark code; a test compares it with product_month_fact.
PRODUCT_MONTH_FACT_SQL = r"""
with files as (
  select file_id,
         row_number() over (partition by file_sha256, sheet_name
                            order by uploaded_at, file_id) = 1 as is_new
  from export_files
), t as (
  select l.file_id, l.source_row_number, l.brand,
    case when trim(order_id) in ('', '-') then null else trim(order_id) end as oid,
    case when trim(order_status) in ('', '-') then null else trim(order_status) end as st,
    case when trim(order_created) in ('', '-') then null else trim(order_created) end as cr,
    case when trim(quantity) in ('', '-') then null else trim(quantity) end as q,
    case when trim(product_name) in ('', '-') then null else trim(product_name) end as pn,
    case when trim(sku_ref) in ('', '-') then null else trim(sku_ref) end as sku,
    case when trim(variation_name) in ('', '-') then null else trim(variation_name) end as var,
    case when trim(buyer_username) in ('', '-') then null else trim(buyer_username) end as buyer,
    [case when trim(product_subtotal) in ('', '-') then null else trim(product_subtotal) end,
     case when trim(order_amount) in ('', '-') then null else trim(order_amount) end,
     case when trim(buyer_paid_shipping) in ('', '-') then null else trim(buyer_paid_shipping) end,
     case when trim(estimated_shipping) in ('', '-') then null else trim(estimated_shipping) end,
     case when trim(reverse_shipping) in ('', '-') then null else trim(reverse_shipping) end,
     case when trim(commission_fee_net) in ('', '-') then null else trim(commission_fee_net) end,
     case when trim(service_fee_net) in ('', '-') then null else trim(service_fee_net) end] as m
  from order_export_lines l join files f on f.file_id = l.file_id and f.is_new
), v as (
  select *,
    list_transform(m, lambda x: case when regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
      then cast(replace(replace(x, '.', ''), ',', '.') as decimal(14,2)) end) as mv,
    case when regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         then try_strptime(cr, '%Y-%m-%d %H:%M') end as created,
    case when regexp_matches(q, '^[0-9]+$') then try_cast(q as integer) end as qty,
    count(*) over (partition by file_id, source_row_number) as key_rows
  from t
), ok as (
  select file_id, source_row_number, brand, oid, st, created, qty, mv[1] as subtotal, pn, sku,
         var, buyer
  from v
  where oid is not null and st is not null and created is not null and qty is not null
    and pn is not null and mv[1] is not null and key_rows = 1
    and len(list_filter(list_zip(m, mv), lambda p: p[1] is not null and p[2] is null)) = 0
), w as (
  select *, max(file_id) over (partition by brand, oid) as win from ok
), lines as (
  select *, date_trunc('month', created) as ref_month, coalesce(sku, '') as sku_ref_key,
         st = 'Concluído' as done
  from w where file_id = win and st in ('Concluído', 'Cancelado')
), sub as (
  select ref_month, brand, sku_ref_key, pn as product_name, sku, var,
    sum(subtotal) filter (where done) as gmv, sum(qty) filter (where done) as units,
    count(*) filter (where done) as completed, count(*) filter (where not done) as canceled,
    count(distinct buyer) filter (where done) as buyers,
    min(file_id * 1000000 + source_row_number) as first_pos
  from lines group by all
), k as (
  select ref_month, brand, sku_ref_key, product_name,
    arg_min(sku, first_pos) filter (where sku is not null) as sku_ref,
    string_agg(var, '; ' order by first_pos) filter (where var is not null) as variation_name,
    coalesce(sum(gmv), 0) as gmv, coalesce(sum(units), 0) as units_sold,
    sum(completed) as completed_orders, sum(canceled) as canceled_orders,
    sum(buyers) as unique_buyers
  from sub group by all
)
select cast(ref_month as date) as ref_month, brand, sku_ref_key, product_name, sku_ref,
  variation_name, gmv, units_sold, completed_orders, canceled_orders,
  case when completed_orders + canceled_orders > 0
       then round(cast(canceled_orders as decimal(20, 0)) * 100
                  / (completed_orders + canceled_orders), 4) end as cancel_rate_pct,
  unique_buyers,
  case when units_sold <> 0
       then ((cast(round(gmv * 100) as hugeint) * 2 + units_sold) // (2 * units_sold)) / 100.0
       end as avg_price
from k
"""


# DuckDB common table expressions for typed, winning-file channel-3 orders (used by the statements
# below): accepted lines of non-repeat files, then one row per (brand, order) of its winning file.
TYPED_ORDERS_CTES = r"""
files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), t as (
  select l.file_id, l.source_row_number, l.brand,
    case when trim(order_id) in ('', '-') then null else trim(order_id) end as oid,
    case when trim(order_status) in ('', '-') then null else trim(order_status) end as st,
    case when trim(order_created) in ('', '-') then null else trim(order_created) end as cr,
    case when trim(quantity) in ('', '-') then null else trim(quantity) end as q,
    case when trim(product_name) in ('', '-') then null else trim(product_name) end as pn,
    [case when trim(product_subtotal) in ('', '-') then null else trim(product_subtotal) end,
     case when trim(order_amount) in ('', '-') then null else trim(order_amount) end,
     case when trim(buyer_paid_shipping) in ('', '-') then null else trim(buyer_paid_shipping) end,
     case when trim(estimated_shipping) in ('', '-') then null else trim(estimated_shipping) end,
     case when trim(reverse_shipping) in ('', '-') then null else trim(reverse_shipping) end,
     case when trim(commission_fee_net) in ('', '-') then null else trim(commission_fee_net) end,
     case when trim(service_fee_net) in ('', '-') then null else trim(service_fee_net) end] as m
  from order_export_lines l join files f on f.file_id = l.file_id and f.is_new
), v as (
  select *,
    list_transform(m, lambda x: case when regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
      then cast(replace(replace(x, '.', ''), ',', '.') as decimal(14,2)) end) as mv,
    case when regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         then try_strptime(cr, '%Y-%m-%d %H:%M') end as created,
    case when regexp_matches(q, '^[0-9]+$') then try_cast(q as integer) end as qty,
    count(*) over (partition by file_id, source_row_number) as key_rows
  from t
), typed as (
  select file_id, brand, oid, st, created, qty, mv[1] as subtotal from v
  where oid is not null and st is not null and created is not null and qty is not null
    and pn is not null and mv[1] is not null and key_rows = 1
    and len(list_filter(list_zip(m, mv), lambda p: p[1] is not null and p[2] is null)) = 0
), winning as (
  select * from (select *, max(file_id) over (partition by brand, oid) as win from typed)
  where file_id = win
), orders3 as (
  select brand, oid, max(created) as created, max(st) as st from winning group by brand, oid
)"""

CANONICAL_STATUS_SQL = """
with """ + TYPED_ORDERS_CTES + """,
feed as (
  select marketplace_id, order_status as raw_status from shop_orders
  where marketplace_id in (1, 2)
  qualify row_number() over (partition by marketplace_id, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), m(marketplace_id, raw, canonical) as (values {statuses}),
u as (select * from feed union all select 3, st from orders3)
select u.marketplace_id, u.raw_status, coalesce(m.canonical, 'unknown') as canonical,
       count(*) as orders
from u left join m on m.marketplace_id = u.marketplace_id and m.raw = trim(u.raw_status)
group by all
"""

DEDUP_EFFECT_SQL = """
with """ + TYPED_ORDERS_CTES + """
select brand, 'before' as stage, count(*) as lines, count(distinct oid) as orders,
       sum(subtotal) as subtotal, sum(qty) as units from typed group by brand
union all
select brand, 'after', count(*), count(distinct oid), sum(subtotal), sum(qty)
from winning group by brand
"""


def canonical_status_sql() -> str:
    from vitrine.functions.lookups import CANONICAL_STATUS
    values = ", ".join("({}, '{}', '{}')".format(mp, raw.replace("'", "''"), canon)
                       for mp, m in CANONICAL_STATUS.items() for raw, canon in m.items())
    return CANONICAL_STATUS_SQL.replace("{statuses}", values)

HOUR_HISTOGRAM_SQL = """
with """ + TYPED_ORDERS_CTES + """,
feed as (
  select marketplace_id, hour(created_at) as hour from shop_orders
  where marketplace_id in (1, 2)
  qualify row_number() over (partition by marketplace_id, brand, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), u as (select * from feed union all select 3, hour(created) from orders3),
c as (select marketplace_id, hour, count(*) as n from u group by all),
grid as (select m.marketplace_id, h.hour
         from generate_series(1, 3) as m(marketplace_id), generate_series(0, 23) as h(hour))
select g.marketplace_id, cast(g.hour as integer) as hour, coalesce(c.n, 0) as orders,
  coalesce(c.n, 0) / nullif(sum(c.n) over (partition by g.marketplace_id), 0) as share
from grid g left join c on c.marketplace_id = g.marketplace_id and c.hour = g.hour
"""

ARRIVAL_ORDER_CHECK_SQL = """
with f as (select file_id, brand, uploaded_at from export_files where source_type = 'orders'),
inv as (
  select brand, count(*) as files,
    count(*) filter (where file_id < prev) as inversions
  from (select *, lag(file_id) over (partition by brand order by uploaded_at, file_id) as prev
        from f)
  group by brand
), of as (
  select distinct l.brand, l.order_id, l.file_id, f.uploaded_at
  from order_export_lines l join f on f.file_id = l.file_id
), po as (
  select brand, order_id, count(*) as n, max(file_id) as max_id,
         arg_max(file_id, (uploaded_at, file_id)) as latest_id
  from of group by all
), multi as (
  select brand, count(*) as multi_file_orders,
         count(*) filter (where max_id <> latest_id) as maxid_not_latest
  from po where n >= 2 group by brand
)
select inv.brand, files, inversions, coalesce(multi_file_orders, 0) as multi_file_orders,
       coalesce(maxid_not_latest, 0) as maxid_not_latest
from inv left join multi using (brand)
"""

# DuckDB common table expressions for typed shop statistics: label forms, calendar checks and
# number formats, over rows of non-repeat files.
TYPED_STATS_CTES = r"""
files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), s0 as (
  select r.file_id, r.source_row_number, r.brand,
    case when trim(period_label) in ('', '-') then null else trim(period_label) end as lbl,
    list_transform([sales, sales_before_discounts, sales_per_order, cancelled_sales,
                    refunded_sales],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as mt,
    list_transform([orders, product_clicks, visitors, cancelled_orders, refunded_orders, buyers,
                    new_buyers, existing_buyers],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as ct,
    list_transform([conversion_rate, repeat_rate],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as pt
  from shop_stats_rows r join files f on f.file_id = r.file_id and f.is_new
), s1 as (
  select *,
    case when regexp_matches(lbl, '^[0-9]{2}/[0-9]{2}/[0-9]{4}-[0-9]{2}/[0-9]{2}/[0-9]{4}$')
           then 'period_total'
         when regexp_matches(lbl, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') then 'daily'
         when regexp_matches(lbl, '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$') then 'hourly'
    end as kind,
    cast(try_strptime(left(lbl, 10), '%d/%m/%Y') as date) as d,
    try_cast(substr(lbl, 12, 2) as integer) as hh, try_cast(substr(lbl, 15, 2) as integer) as mi,
    cast(try_strptime(substr(lbl, 12, 10), '%d/%m/%Y') as date) as d_end,
    list_transform(mt, lambda x: case when regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
      then cast(replace(replace(x, '.', ''), ',', '.') as decimal(14,2)) end) as mv,
    list_transform(ct, lambda x: case when regexp_matches(x, '^[0-9]+(\.[0-9]{3})*$')
      then cast(replace(x, '.', '') as integer) end) as cv
  from s0
), stats_typed as (
  select file_id, source_row_number, brand, kind as row_type,
    case when kind in ('daily', 'hourly') then d end as stat_date,
    case when kind = 'hourly' then hh end as stat_hour,
    case when kind = 'period_total' then d end as period_start,
    case when kind = 'period_total' then d_end end as period_end,
    mv[1] as sales, mv[4] as cancelled_sales, mv[5] as refunded_sales,
    cv[1] as orders, cv[3] as visitors, cv[6] as buyers, cv[7] as new_buyers,
    cast(replace(replace(pt[1], '%', ''), ',', '.') as decimal(8,2)) as conversion_rate_pct
  from s1
  where kind is not null and d is not null
    and (kind <> 'hourly' or (hh <= 23 and mi = 0))
    and (kind <> 'period_total' or (d_end is not null and d <= d_end))
    and len(list_filter(list_zip(mt, mv), lambda p: p[1] is not null and p[2] is null)) = 0
    and len(list_filter(list_zip(ct, cv), lambda p: p[1] is not null and p[2] is null)) = 0
    and len(list_filter(pt, lambda x: x is not null
        and not regexp_matches(x, '^-?[0-9]+([.,][0-9]+)?%?$'))) = 0
)"""

SHOP_STATS_NET_GMV_SQL = """
with """ + TYPED_STATS_CTES + """,
w as (
  select * from stats_typed where row_type = 'daily'
  qualify row_number() over (partition by brand, stat_date
                             order by file_id desc, source_row_number desc) = 1
)
select brand, stat_date,
  case when sales is not null then sales - coalesce(cancelled_sales, 0)
       - coalesce(refunded_sales, 0) end as net_gmv,
  sales - coalesce(cancelled_sales, 0) - coalesce(refunded_sales, 0) < 0 as negative,
  visitors, buyers
from w
"""

HOURLY_TO_DAY_SQL = """
with """ + TYPED_STATS_CTES + """,
h as (
  select file_id, stat_date, first(brand) as brand, count(distinct stat_hour) as hours,
    count(*) as n, sum(coalesce(sales, 0)) as hs, sum(coalesce(cancelled_sales, 0)) as hc,
    sum(coalesce(refunded_sales, 0)) as hr, sum(coalesce(orders, 0)) as ho,
    sum(coalesce(visitors, 0)) as hv, sum(sales) as sales_sum, sum(orders) as orders_sum
  from stats_typed where row_type = 'hourly' group by file_id, stat_date
), d as (
  select * from stats_typed where row_type = 'daily'
  qualify row_number() over (partition by file_id, stat_date
                             order by source_row_number desc) = 1
)
select h.file_id, h.brand, h.stat_date, cast(h.hours as integer) as hours,
  h.hours = 24 and h.n = 24 as complete,
  h.hours = 24 and h.n = 24 and d.file_id is not null
    and hs = coalesce(d.sales, 0) and hc = coalesce(d.cancelled_sales, 0)
    and hr = coalesce(d.refunded_sales, 0) and ho = coalesce(d.orders, 0)
    and hv = coalesce(d.visitors, 0) as reconciled,
  sales_sum, orders_sum, d.buyers
from h left join d on d.file_id = h.file_id and d.stat_date = h.stat_date
"""

ADS_DAILY_SPREAD_SQL = r"""
with files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), periods as (
  select file_id,
    trim(substr(line, strpos(line, ',') + 1)) as val
  from (select file_id,
          list_filter(meta_lines, lambda x: trim(split_part(x, ',', 1)) = 'Período')[1] as line
        from export_files where source_type = 'ads') where line is not null
), ok_periods as (
  select file_id,
    cast(try_strptime(regexp_extract(val, '^([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') as date)
      as p0,
    cast(try_strptime(regexp_extract(val, '([0-9]{2}/[0-9]{2}/[0-9]{4})$', 1), '%d/%m/%Y') as date)
      as p1
  from periods
  where regexp_matches(val, '^[0-9]{2}/[0-9]{2}/[0-9]{4} *- *[0-9]{2}/[0-9]{2}/[0-9]{4}$')
), a as (
  select a.file_id, a.source_row_number, a.brand, p.p0, p.p1,
    list_transform([impressions, clicks, conversions, items_sold, gmv, expense, started_at,
                    ended_at, ad_name, ad_status],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as x, ad_seq
  from ads_rows a join files f on f.file_id = a.file_id and f.is_new
  join ok_periods p on p.file_id = a.file_id
  where p.p0 is not null and p.p1 is not null and p.p0 <= p.p1
), ok as (
  select file_id, brand, p0, p1, cast(x[1] as bigint) as imp, cast(x[2] as bigint) as clk,
    case when x[5] is not null then cast(replace(replace(x[5], '.', ''), ',', '.') as decimal(14,2))
         end as g,
    case when x[6] is not null then cast(replace(replace(x[6], '.', ''), ',', '.') as decimal(14,2))
         end as e
  from a
  where regexp_matches(x[1], '^[0-9]+$') and regexp_matches(x[2], '^[0-9]+$')
    and (x[3] is null or regexp_matches(x[3], '^[0-9]+$'))
    and (x[4] is null or regexp_matches(x[4], '^[0-9]+$'))
    and (x[5] is null or regexp_matches(x[5], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))
    and (x[6] is null or regexp_matches(x[6], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))
    and regexp_matches(x[7], '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    and try_strptime(x[7], '%d/%m/%Y %H:%M:%S') is not null
    and (x[8] is null or (regexp_matches(x[8], '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                          and try_strptime(x[8], '%d/%m/%Y %H:%M:%S') is not null))
    and x[9] is not null and x[10] is not null and ad_seq is not null
), pf as (
  select file_id, brand, p0, p1, sum(coalesce(e, 0)) as e, sum(coalesce(g, 0)) as g,
    sum(coalesce(imp, 0)) as imp, sum(coalesce(clk, 0)) as clk, date_diff('day', p0, p1) + 1 as days
  from ok group by all
), d as (
  select brand, cast(s.d as date) as date,
    sum(cast(e / days as decimal(18,6))) as ad_spend, sum(cast(g / days as decimal(18,6))) as ad_revenue,
    sum(cast(imp as double) / days) as impressions, sum(cast(clk as double) / days) as clicks
  from pf, generate_series(p0, p1, interval 1 day) as s(d) group by all
)
select brand, date, ad_spend, ad_revenue, impressions, clicks,
  case when ad_spend <> 0 then cast(ad_revenue as double) / cast(ad_spend as double) end as roas,
  case when impressions <> 0 then clicks / impressions end as ctr
from d
"""

TYPED_SHOP_STATS_SQL = """
with """ + TYPED_STATS_CTES + """
select file_id, source_row_number, brand, row_type, stat_date, stat_hour, period_start,
  period_end, sales, cancelled_sales, refunded_sales, orders, visitors, buyers, new_buyers,
  conversion_rate_pct
from stats_typed
"""

TYPED_ADS_ROWS_SQL = r"""
with files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), periods as (
  select file_id,
    trim(substr(line, strpos(line, ',') + 1)) as val
  from (select file_id,
          list_filter(meta_lines, lambda x: trim(split_part(x, ',', 1)) = 'Período')[1] as line
        from export_files where source_type = 'ads') where line is not null
), ok_periods as (
  select file_id,
    cast(try_strptime(regexp_extract(val, '^([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') as date)
      as p0,
    cast(try_strptime(regexp_extract(val, '([0-9]{2}/[0-9]{2}/[0-9]{4})$', 1), '%d/%m/%Y') as date)
      as p1
  from periods
  where regexp_matches(val, '^[0-9]{2}/[0-9]{2}/[0-9]{4} *- *[0-9]{2}/[0-9]{2}/[0-9]{4}$')
), a as (
  select a.file_id, a.source_row_number, a.brand, p.p0, p.p1,
    list_transform([impressions, clicks, conversions, items_sold, gmv, expense, started_at,
                    ended_at, ad_name, ad_status],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as x, ad_seq
  from ads_rows a join files f on f.file_id = a.file_id and f.is_new
  join ok_periods p on p.file_id = a.file_id
  where p.p0 is not null and p.p1 is not null and p.p0 <= p.p1
), ok as (
  select file_id, source_row_number, brand, p0 as report_period_start, p1 as report_period_end,
    ad_seq, x[9] as ad_name, x[10] as ad_status,
    try_strptime(x[7], '%d/%m/%Y %H:%M:%S') as started_at,
    case when x[8] is not null then try_strptime(x[8], '%d/%m/%Y %H:%M:%S') end as ended_at,
    cast(x[1] as bigint) as impressions, cast(x[2] as bigint) as clicks,
    cast(x[3] as integer) as conversions, cast(x[4] as integer) as items_sold,
    case when x[5] is not null then cast(replace(replace(x[5], '.', ''), ',', '.') as decimal(14,2))
         end as gmv,
    case when x[6] is not null then cast(replace(replace(x[6], '.', ''), ',', '.') as decimal(14,2))
         end as expense
  from a
  where regexp_matches(x[1], '^[0-9]+$') and regexp_matches(x[2], '^[0-9]+$')
    and (x[3] is null or regexp_matches(x[3], '^[0-9]+$'))
    and (x[4] is null or regexp_matches(x[4], '^[0-9]+$'))
    and (x[5] is null or regexp_matches(x[5], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))
    and (x[6] is null or regexp_matches(x[6], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))
    and regexp_matches(x[7], '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    and try_strptime(x[7], '%d/%m/%Y %H:%M:%S') is not null
    and (x[8] is null or (regexp_matches(x[8], '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                          and try_strptime(x[8], '%d/%m/%Y %H:%M:%S') is not null))
    and x[9] is not null and x[10] is not null and ad_seq is not null
)
select * from ok
"""
