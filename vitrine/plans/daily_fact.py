"""Daily performance fact: one row per (date, shop, channel) from all three channels' sources.

Channels 1–2 take the latest daily load of each day; channel 1's GMV, orders and ticket come from the
order feed when it has the day. Channel 3 comes from the winning-file orders, with visitors and
buyers from the shop statistics and ad money from the ads reports spread over their days. Every
source key present in any source gives a row; nothing missing becomes 0.

The load job validates its window, runs the seven batch checks (a critical failure stops it before
any write), upserts the rows into the stored fact as a new version and appends a run audit row.
"""

from __future__ import annotations

import datetime as dt
import traceback
import uuid
import warnings

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, zero_or_nan_to_null, zero_to_null
from vitrine.operators.publish import VersionedTable, append_rows, upsert
from vitrine.plans import bazaar as B
from vitrine.plans import feeds as FD
from vitrine.session import checkpoint_root
from vitrine.sources.tables import Tables

FACT_KEY = ("date", "loja_id", "marketplace_id")
FACT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("date", "date"), ("loja_id", "int"), ("marketplace_id", "int"),
    ("gmv", "decimal(18,2)"), ("orders", "bigint"), ("units_sold", "bigint"),
    ("avg_ticket", "decimal(14,2)"), ("unique_buyers", "bigint"), ("visitors", "bigint"),
    ("conversion_rate", "double"), ("canceled_orders", "bigint"), ("returned_orders", "bigint"),
    ("ad_spend", "decimal(14,2)"), ("ad_revenue", "decimal(14,2)"), ("roas", "double"),
    ("gmv_video", "decimal(18,2)"), ("gmv_live", "decimal(18,2)"), ("gmv_card", "decimal(18,2)"),
    ("total_fees", "decimal(14,2)"), ("total_settlement", "decimal(18,2)"),
    ("seller_shipping_cost", "decimal(14,2)"),
)
CHECK_SEVERITY = {
    "gmv_non_negative": "warning", "date_range": "warning", "key_not_null": "critical",
    "known_shop": "critical", "known_channel": "critical", "orders_non_negative": "warning",
    "duplicate_key": "critical",
}
MAX_WINDOW_DAYS = 366
# Daily-load columns the fact copies (besides key, load time, gmv and orders).
FEED_COLUMNS = ("items_sold", "buyers", "visitors", "conversion_rate", "canceled_orders",
                "returned_orders", "ad_spend", "ad_revenue", "gmv_video", "gmv_live", "gmv_card",
                "total_fees", "total_settlement", "shipping_cost")


def _typed(col: str, dtype: str):
    return F.col(col).cast(dtype).alias(col)


def _feed_rows(t: Tables, all_brands: bool, all_versions: bool) -> DataFrame:
    """Channels 1–2 rows keyed by (date, marketplace_id, brand), channel 1 overridden by the feed."""
    if all_versions:
        bd = t.brand_daily.filter(F.col("marketplace_id").isin(1, 2))
        if not all_brands:
            bd = bd.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")
    else:
        bd = FD.latest_daily_loads(t, active_only=not all_brands, marketplaces=(1, 2),
                                   columns=FEED_COLUMNS).drop("loja_id")
    loads = bd
    bd = bd.select(F.col("ref_date").alias("date"), "marketplace_id", "brand", "gmv", "orders",
                   F.col("items_sold").alias("units_sold"),
                   F.col("buyers").alias("unique_buyers"), "visitors", "conversion_rate",
                   "canceled_orders", "returned_orders", "ad_spend", "ad_revenue", "gmv_video",
                   "gmv_live", "gmv_card", "total_fees", "total_settlement",
                   F.col("shipping_cost").alias("seller_shipping_cost"),
                   F.lit(True).alias("_bd"))
    latest = None if all_versions else loads.filter(F.col("marketplace_id") == 1)
    video = FD.video_daily_gmv(t, active_only=not all_brands, loads=latest).select(
        "date", "brand", F.lit(1).alias("marketplace_id"), F.col("gmv").alias("_v_gmv"),
        F.col("orders").alias("_v_orders"), F.col("avg_ticket").alias("_v_ticket"),
        F.lit(True).alias("_v"))
    j = bd.join(video, ["date", "marketplace_id", "brand"], "full_outer")
    has_v = F.coalesce(F.col("_v"), F.lit(False))
    return (j.withColumn("gmv", F.when(has_v, F.col("_v_gmv")).otherwise(F.col("gmv")))
            .withColumn("orders", F.when(has_v, F.col("_v_orders")).otherwise(F.col("orders")))
            .withColumn("avg_ticket", F.when(has_v, F.col("_v_ticket")))
            .drop("_v_gmv", "_v_orders", "_v_ticket", "_v", "_bd"))


def _bazaar_rows(t: Tables) -> DataFrame:
    """Channel-3 rows keyed by (date, brand): orders, shop statistics and spread ads combined.

    Each source has at most one row per (date, brand), so the three are stacked and folded with one
    grouped aggregation (one shuffle) instead of two full outer joins."""
    orders = B.channel3_order_daily(t).select(
        "date", "brand", "gmv", "orders", "units_sold", "avg_ticket", "canceled_orders",
        "returned_orders", "total_fees")
    stats = B.shop_stats_net_gmv(t).select(F.col("stat_date").alias("date"), "brand",
                                           F.col("visitors").cast("long").alias("visitors"),
                                           F.col("buyers").cast("long").alias("unique_buyers"))
    ads = B.ads_daily_spread(t).select("date", "brand",
                                       F.round("ad_spend", 2).cast("decimal(14,2)").alias("ad_spend"),
                                       F.round("ad_revenue", 2).cast("decimal(14,2)")
                                       .alias("ad_revenue"))
    stacked = orders.unionByName(stats, allowMissingColumns=True).unionByName(
        ads, allowMissingColumns=True)
    measures = [c for c in stacked.columns if c not in ("date", "brand")]
    folded = stacked.groupBy("date", "brand").agg(*[F.max(c).alias(c) for c in measures])
    return folded.select(
        "date", F.lit(3).alias("marketplace_id"), "brand", "gmv", "orders", "units_sold",
        "avg_ticket", "unique_buyers", "visitors", F.lit(None).cast("double").alias("conversion_rate"),
        "canceled_orders", "returned_orders", "ad_spend", "ad_revenue",
        *[F.lit(None).cast("decimal(18,2)").alias(c) for c in ("gmv_video", "gmv_live", "gmv_card")],
        "total_fees", F.lit(None).cast("decimal(18,2)").alias("total_settlement"),
        F.lit(None).cast("decimal(14,2)").alias("seller_shipping_cost"))


def daily_fact_rows(t: Tables, all_brands: bool = False, all_versions: bool = False) -> DataFrame:
    """The canonical daily rows. ``all_brands`` keeps brands without an active shop (loja_id null)
    and ``all_versions`` keeps every daily load instead of the latest — the batch the checks see."""
    feed = _feed_rows(t, all_brands, all_versions)
    bazaar = _bazaar_rows(t)
    if not all_brands:
        bazaar = bazaar.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")
    rows = feed.unionByName(bazaar, allowMissingColumns=True)
    shops = t.active_shops.select("brand", "loja_id")
    rows = rows.join(F.broadcast(shops), "brand", "left" if all_brands else "inner")
    spend = F.col("ad_spend").cast("decimal(14,2)")
    rev = F.col("ad_revenue").cast("decimal(14,2)")
    projected = (rows
                 .withColumn("visitors", zero_to_null("visitors"))
                 .withColumn("conversion_rate", zero_or_nan_to_null("conversion_rate"))
                 .withColumn("roas", F.when(spend > 0, rev.cast("double") / spend.cast("double"))))
    return projected.select(*[_typed(c, d) for c, d in FACT_COLUMNS])


def daily_fact(t: Tables) -> DataFrame:
    """The daily fact (a session snapshot: every KPI query reads it)."""
    return t.snapshot("daily_fact", lambda: daily_fact_rows(t))


# ----------------------------------------------------------------------------- checks and load


def fact_quality_checks_of(rows: DataFrame, shop_ids: DataFrame, run_date: dt.date,
                           min_date: dt.date = dt.date(2024, 1, 1),
                           max_date: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """The seven batch checks over ``rows``, which are counted once per key; all checks then add up keys."""
    keys = rows.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("gmv") < 0).alias("negative_gmv"),
        count_if(F.col("orders") < 0).alias("negative_orders"))
    known = shop_ids.select(F.col("loja_id").alias("_known_id")).distinct()
    keys = keys.join(F.broadcast(known), F.col("loja_id") == F.col("_known_id"), "left")
    d, channel = F.col("date"), F.col("marketplace_id")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    flags = keys.agg(
        F.coalesce(F.sum("negative_gmv"), F.lit(0)).alias("gmv_non_negative"),
        rows_where(d.isNull() | (d < F.lit(min_date)) | (d > F.lit(max_date)) | (d > F.lit(run_date)))
        .alias("date_range"),
        rows_where(d.isNull() | F.col("loja_id").isNull() | channel.isNull()).alias("key_not_null"),
        rows_where(F.col("_known_id").isNull()).alias("known_shop"),
        rows_where(channel.isNull() | ~channel.isin(1, 2, 3)).alias("known_channel"),
        F.coalesce(F.sum("negative_orders"), F.lit(0)).alias("orders_non_negative"),
        rows_where(F.col("n") > 1).alias("duplicate_key"))
    names = list(CHECK_SEVERITY)
    long_flags = flags.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("failed")) for n in names])))
    sev = F.create_map(*[F.lit(x) for kv in CHECK_SEVERITY.items() for x in kv])
    return long_flags.select(
        "check", F.try_element_at(sev, F.col("check")).alias("severity"), "failed",
        (F.col("failed") == 0).alias("passed"))


def fact_quality_checks(t: Tables, run_date: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    rows = daily_fact_rows(t, all_brands=True, all_versions=True)
    return fact_quality_checks_of(rows, t.read("shops").select("loja_id"), run_date)


def validate_window(d0: dt.date, d1: dt.date, max_days: int = MAX_WINDOW_DAYS) -> None:
    if d0 > d1:
        raise ValueError(f"load window starts after it ends: {d0} > {d1}")
    if (d1 - d0).days + 1 > max_days:
        raise ValueError(f"load window of {(d1 - d0).days + 1} days exceeds {max_days}")


class CriticalCheckFailure(RuntimeError):
    pass


def require_video_subtotals(video: DataFrame) -> int:
    """Stop a load when an order that counts towards channel-1 GMV has no sub_total; otherwise the
    number of orders with an unexpected status, with a warning if there are any. ``video`` is as
    from ``feeds.video_daily_gmv``."""
    found = video.agg(F.sum("eligible_null_subtotal").alias("missing"),
                      F.sum("unexpected").alias("unexpected")).first()
    if found["missing"]:
        raise CriticalCheckFailure(f"{found['missing']} order(s) without sub_total; nothing written")
    if found["unexpected"]:
        warnings.warn(f"{found['unexpected']} order(s) with an unexpected status", stacklevel=2)
    return found["unexpected"] or 0


def load_daily_fact(t: Tables, fact: VersionedTable, audit_root: str, d0: dt.date, d1: dt.date,
                    run_date: dt.date) -> dict:
    """Validate → check → upsert as a new version → audit. Returns the audit record."""
    spark = t.spark
    started = dt.datetime.now(dt.timezone.utc)
    record = {"job": "daily_fact", "window_start": d0, "window_end": d1, "started_at": started,
              "finished_at": None, "rows": 0, "min_date": None, "max_date": None, "error": None}
    try:
        validate_window(d0, d1)
        in_window = (F.col("date") >= F.lit(d0)) & (F.col("date") <= F.lit(d1))
        # Written first, so that the checks see exactly the rows that are loaded.
        staged = f"{checkpoint_root(spark)}/daily-load-{uuid.uuid4().hex}"
        daily_fact_rows(t).filter(in_window).write.parquet(staged)
        new = spark.read.parquet(staged)
        checks = fact_quality_checks_of(new, t.read("shops").select("loja_id"), run_date)
        checks = checks.withColumn("run_started_at", F.lit(started)).cache()
        append_rows(checks, f"{audit_root}/quality_checks")
        failed = checks.filter((F.col("severity") == "critical") & ~F.col("passed")).count()
        if failed:
            raise CriticalCheckFailure(f"{failed} critical check(s) failed; nothing written")
        require_video_subtotals(FD.video_daily_gmv(t, d0, d1))
        stored = fact.read()
        merged = new if stored is None else upsert(stored, new, FACT_KEY, origin_col=None)
        # Counted while the rows are written, after the shuffle, so that no row counts twice.
        written = Observation("daily-load")
        loaded = F.when(in_window, F.col("date"))
        fact.publish(merged.repartition("date").observe(
            written, F.count(loaded).alias("rows"), F.min(loaded).alias("min_date"),
            F.max(loaded).alias("max_date")))
        record.update(written.get)
    except Exception as exc:
        record["error"] = "".join(traceback.format_exception_only(type(exc), exc)).strip()
        raise
    finally:
        record["finished_at"] = dt.datetime.now(dt.timezone.utc)
        schema = ("job STRING, window_start DATE, window_end DATE, started_at TIMESTAMP, "
                  "finished_at TIMESTAMP, rows BIGINT, min_date DATE, max_date DATE, error STRING")
        append_rows(spark.createDataFrame([record], schema), f"{audit_root}/runs")
    return record


# DuckDB statement of the daily fact from the source tables (tables as views), written
# independently of the Spark code; a test compares it with daily_fact. It reuses the channel-3 daily
# statement for the order side.
DAILY_FACT_SQL_TEMPLATE = r"""
with files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), shops_active as (
  select brand_key as brand, loja_id from shops where active
), c3 as ({channel3_daily}),
s0 as (
  select r.file_id, r.source_row_number, r.brand,
    case when trim(period_label) in ('', '-') then null else trim(period_label) end as lbl,
    [sales, sales_before_discounts, sales_per_order, cancelled_sales, refunded_sales] as money,
    [orders, product_clicks, visitors, cancelled_orders, refunded_orders, buyers, new_buyers,
     existing_buyers] as counts,
    [conversion_rate, repeat_rate] as pcts
  from shop_stats_rows r join files f on f.file_id = r.file_id and f.is_new
), s1 as (
  select *,
    list_transform(money, lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as mt,
    list_transform(counts, lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as ct,
    list_transform(pcts, lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as pt
  from s0
), s2 as (
  select file_id, source_row_number, brand, lbl,
    regexp_matches(lbl, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') as is_day,
    try_strptime(lbl, '%d/%m/%Y') as day,
    case when mt[1] is not null and regexp_matches(mt[1], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
         then cast(replace(replace(mt[1], '.', ''), ',', '.') as decimal(14,2)) end as sales,
    case when mt[4] is not null and regexp_matches(mt[4], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
         then cast(replace(replace(mt[4], '.', ''), ',', '.') as decimal(14,2)) end as cancelled,
    case when mt[5] is not null and regexp_matches(mt[5], '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
         then cast(replace(replace(mt[5], '.', ''), ',', '.') as decimal(14,2)) end as refunded,
    case when regexp_matches(ct[3], '^[0-9]+(\.[0-9]{3})*$')
         then cast(replace(ct[3], '.', '') as integer) end as visitors,
    case when regexp_matches(ct[6], '^[0-9]+(\.[0-9]{3})*$')
         then cast(replace(ct[6], '.', '') as integer) end as buyers,
    len(list_filter(mt, lambda x: x is not null
        and not regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))) = 0
    and len(list_filter(ct, lambda x: x is not null
        and not regexp_matches(x, '^[0-9]+(\.[0-9]{3})*$'))) = 0
    and len(list_filter(pt, lambda x: x is not null
        and not regexp_matches(x, '^-?[0-9]+([.,][0-9]+)?%?$'))) = 0 as numbers_ok
  from s1
), stats as (
  select brand, cast(day as date) as date, visitors, buyers from s2
  where is_day and day is not null and numbers_ok
  qualify row_number() over (partition by brand, cast(day as date)
                             order by file_id desc, source_row_number desc) = 1
), periods as (
  select file_id, brand,
    list_filter(meta_lines, lambda x: trim(split_part(x, ',', 1)) = 'Período')[1] as line
  from export_files where source_type = 'ads'
), periods2 as (
  select file_id, brand,
    regexp_extract(trim(substr(line, strpos(line, ',') + 1)),
      '^([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}) *- *([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}})$', ['a', 'b']) as g
  from periods where line is not null
), periods3 as (
  select file_id, cast(try_strptime(g.a, '%d/%m/%Y') as date) as p0,
         cast(try_strptime(g.b, '%d/%m/%Y') as date) as p1
  from periods2
), ok_periods as (
  select * from periods3 where p0 is not null and p1 is not null and p0 <= p1
), a0 as (
  select a.file_id, a.brand, p.p0, p.p1,
    case when trim(impressions) in ('', '-') then null else trim(impressions) end as imp,
    case when trim(clicks) in ('', '-') then null else trim(clicks) end as clk,
    case when trim(conversions) in ('', '-') then null else trim(conversions) end as conv,
    case when trim(items_sold) in ('', '-') then null else trim(items_sold) end as items,
    case when trim(gmv) in ('', '-') then null else trim(gmv) end as g,
    case when trim(expense) in ('', '-') then null else trim(expense) end as e,
    case when trim(started_at) in ('', '-') then null else trim(started_at) end as st,
    case when trim(ended_at) in ('', '-') then null else trim(ended_at) end as en,
    case when trim(ad_name) in ('', '-') then null else trim(ad_name) end as nm,
    case when trim(ad_status) in ('', '-') then null else trim(ad_status) end as ss, ad_seq
  from ads_rows a join files f on f.file_id = a.file_id and f.is_new
  join ok_periods p on p.file_id = a.file_id
), a1 as (
  select file_id, brand, p0, p1,
    cast(imp as bigint) as imp, cast(clk as bigint) as clk,
    case when g is not null then cast(replace(replace(g, '.', ''), ',', '.') as decimal(14,2)) end as g,
    case when e is not null then cast(replace(replace(e, '.', ''), ',', '.') as decimal(14,2)) end as e
  from a0
  where regexp_matches(imp, '^[0-9]+$') and regexp_matches(clk, '^[0-9]+$')
    and (conv is null or regexp_matches(conv, '^[0-9]+$'))
    and (items is null or regexp_matches(items, '^[0-9]+$'))
    and (g is null or regexp_matches(g, '^-?[0-9]+(\.[0-9]{{3}})*(,[0-9]{{1,2}})?$'))
    and (e is null or regexp_matches(e, '^-?[0-9]+(\.[0-9]{{3}})*(,[0-9]{{1,2}})?$'))
    and regexp_matches(st, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
    and try_strptime(st, '%d/%m/%Y %H:%M:%S') is not null
    and (en is null or (regexp_matches(en, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                        and try_strptime(en, '%d/%m/%Y %H:%M:%S') is not null))
    and nm is not null and ss is not null and ad_seq is not null
), per_file as (
  select file_id, brand, p0, p1, sum(coalesce(e, 0)) as e, sum(coalesce(g, 0)) as g,
         date_diff('day', p0, p1) + 1 as days
  from a1 group by all
), ads as (
  select brand, cast(d as date) as date,
    round(sum(cast(e / days as decimal(18,6))), 2) as ad_spend,
    round(sum(cast(g / days as decimal(18,6))), 2) as ad_revenue
  from per_file, generate_series(p0, p1, interval 1 day) as s(d)
  group by all
), ch3 as (
  select coalesce(c3.date, st.date, ads.date) as date,
         coalesce(c3.brand, st.brand, ads.brand) as brand,
         c3.gmv, c3.orders, c3.units_sold, c3.avg_ticket, st.buyers as unique_buyers,
         st.visitors, c3.canceled_orders, c3.returned_orders, ads.ad_spend, ads.ad_revenue,
         c3.total_fees
  from c3 full join stats st on st.date = c3.date and st.brand = c3.brand
  full join ads on ads.date = coalesce(c3.date, st.date) and ads.brand = coalesce(c3.brand, st.brand)
), loads as (
  select * from brand_daily
  where marketplace_id in (1, 2) and brand in (select brand from shops_active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), video as ({video_daily}),
ch12 as (
  select coalesce(l.ref_date, v.date) as date, coalesce(l.marketplace_id, 1) as marketplace_id,
    coalesce(l.brand, v.brand) as brand,
    case when v.date is not null then v.gmv else l.gmv end as gmv,
    case when v.date is not null then v.orders else l.orders end as orders,
    l.items_sold as units_sold, v.avg_ticket as avg_ticket, l.buyers as unique_buyers,
    l.visitors, l.conversion_rate, l.canceled_orders, l.returned_orders, l.ad_spend, l.ad_revenue,
    l.gmv_video, l.gmv_live, l.gmv_card, l.total_fees, l.total_settlement,
    l.shipping_cost as seller_shipping_cost
  from loads l full join video v
    on v.date = l.ref_date and v.brand = l.brand and l.marketplace_id = 1
)
select f.date, s.loja_id, f.marketplace_id, f.gmv, f.orders, f.units_sold, f.avg_ticket,
  f.unique_buyers, nullif(f.visitors, 0) as visitors,
  case when f.conversion_rate = 0 or isnan(f.conversion_rate) then null
       else f.conversion_rate end as conversion_rate,
  f.canceled_orders, f.returned_orders, f.ad_spend, f.ad_revenue,
  case when f.ad_spend > 0 then cast(f.ad_revenue as double) / cast(f.ad_spend as double) end as roas,
  f.gmv_video, f.gmv_live, f.gmv_card, f.total_fees, f.total_settlement, f.seller_shipping_cost
from (
  select date, marketplace_id, brand, gmv, orders, units_sold, avg_ticket, unique_buyers, visitors,
         conversion_rate, canceled_orders, returned_orders, ad_spend, ad_revenue, gmv_video,
         gmv_live, gmv_card, total_fees, total_settlement, seller_shipping_cost from ch12
  union all
  select date, 3, brand, gmv, orders, units_sold, avg_ticket, unique_buyers, visitors, null,
         canceled_orders, returned_orders, ad_spend, ad_revenue, null, null, null, total_fees,
         null, null from ch3
) f join shops_active s on s.brand = f.brand
"""


def daily_fact_sql() -> str:
    """The DuckDB statement of the daily fact, with its channel-3 and channel-1 parts filled in."""
    from vitrine.plans.bazaar import CHANNEL3_ORDER_DAILY_SQL
    from vitrine.plans.feeds import VIDEO_DAILY_GMV_SQL
    return DAILY_FACT_SQL_TEMPLATE.replace("{channel3_daily}", CHANNEL3_ORDER_DAILY_SQL).replace(
        "{video_daily}", VIDEO_DAILY_GMV_SQL).replace("{{", "{").replace("}}", "}")


def over_fact_sql(statement: str) -> str:
    """A statement that reads a ``daily_fact`` view, made self-contained over the source tables
    by defining the fact as a common table expression."""
    body = statement.strip()
    fact = f"daily_fact as ({daily_fact_sql()})"
    if body[:4].lower() == "with":
        return f"with {fact},{body[4:]}"
    return f"with {fact}\n{body}"
