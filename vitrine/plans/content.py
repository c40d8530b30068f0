"""Channel-1 content queries: brand detail, product funnel, creators and live selling.

Creator handles are compared exactly (case matters). A very frequent handle is only a large group of
a partial aggregate (sums and counts combine per task before the shuffle), never a large sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import pct, ratio, sum0
from vitrine.operators.ranking import top_k
from vitrine.plans import feeds as FD
from vitrine.plans.period import MARCH_2026, Period
from vitrine.sources.tables import Tables

LAST_30 = Period.of("2026-06-01", "2026-06-30")
LAST_14 = Period.of("2026-06-17", "2026-06-30")
LAST_7 = Period.of("2026-06-24", "2026-06-30")


def _between(c: str, p: Period):
    return F.col(c).between(F.lit(p.start), F.lit(p.end))


def brand_detail_month(t: Tables, brand: str = "aurel", p: Period = MARCH_2026) -> DataFrame:
    """One row of channel-1 brand detail for a month from daily loads and creator rows."""
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1,),
                              columns=("page_views", "visitors")).filter(F.col("brand") == brand)
    with_visits = F.col("visitors") > 0
    daily = b.agg(
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"),
        F.sum("page_views").alias("_pv"),
        F.sum(F.when(with_visits, F.col("orders"))).alias("_vo"),
        F.sum(F.when(with_visits, F.col("visitors"))).alias("_vv"), F.lit(1).alias("_k"))
    c = t.creator_daily.filter((F.col("brand") == brand) & _between("ref_date", p))
    creators = c.agg(
        F.count_distinct("creator_handle").alias("creators"), F.sum("gmv").alias("_cg"),
        F.sum("live_sessions").alias("live_sessions"),
        F.sum(F.when(F.col("content_type") == "live", F.col("gmv"))).alias("_lg"),
        F.lit(1).alias("_k"))
    j = daily.join(creators, "_k")
    return j.select(
        F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
        pct("_vo", "_vv").alias("conversion_pct"), ratio("gmv", "_pv").alias("gmv_per_view"),
        F.col("creators").cast("long"), ratio("_cg", "creators").alias("gmv_per_creator"),
        F.col("live_sessions").cast("long"), pct("_lg", "_cg").alias("live_gmv_share"))


def channel_funnel(t: Tables, brand: str = "aurel", p: Period = MARCH_2026) -> DataFrame:
    rows = t.product_daily.filter((F.col("brand") == brand) & _between("ref_date", p))
    g = rows.agg(F.sum("impressions").alias("impressions"), F.sum("page_views").alias("page_views"),
                 F.sum("items_sold").alias("items_sold"))
    return g.select(F.col("impressions").cast("long"), F.col("page_views").cast("long"),
                    F.col("items_sold").cast("long"),
                    pct("page_views", "impressions").alias("ctr_pct"),
                    pct("items_sold", "page_views").alias("cvr_pct"))


def available_months(t: Tables, brand: str = "aurel") -> DataFrame:
    return (t.creator_daily.filter(F.col("brand") == brand)
            .select(F.trunc("ref_date", "month").alias("month")).distinct())


def top_creators(t: Tables, per_month: int = 5, recent_top: int = 30,
                 window: Period = LAST_7) -> DataFrame:
    c = t.creator_daily.withColumn("_g", F.coalesce(F.col("gmv"), F.lit(0)))
    monthly = (c.groupBy("brand", F.trunc("ref_date", "month").alias("month"), "creator_handle")
               .agg(F.sum("_g").alias("gmv"), F.sum("orders").alias("orders"))
               .filter(F.col("gmv") != 0))
    month_top = top_k(monthly, ["brand", "month"],
                      [F.col("gmv").desc(), F.col("creator_handle").asc()], per_month)
    recent = (c.filter(_between("ref_date", window)).groupBy("creator_handle")
              .agg(F.sum("_g").alias("gmv"), F.sum("orders").alias("orders"))
              .filter(F.col("gmv") != 0))
    recent_top = top_k(recent, [], [F.col("gmv").desc(), F.col("creator_handle").asc()], recent_top)
    a = month_top.select(F.lit("month").alias("list"), "brand", "month", "creator_handle", "gmv",
                         "orders", "rank")
    b = recent_top.select(F.lit("last7").alias("list"), F.lit(None).cast("string").alias("brand"),
                          F.lit(None).cast("date").alias("month"), "creator_handle", "gmv",
                          "orders", "rank")
    return a.unionByName(b).select("list", "brand", "month", "creator_handle",
                                   F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
                                   F.col("rank").cast("int"))


def live_sessions_30d(t: Tables, p: Period = LAST_30) -> DataFrame:
    lives = t.creator_daily.filter(_between("ref_date", p) & (F.col("content_type") == "live"))
    g = lives.groupBy("brand").agg(
        F.sum("live_sessions").alias("sessions"), F.sum("live_minutes").alias("minutes"),
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"),
        F.count_distinct("creator_handle").alias("creators"))
    return g.filter(F.col("sessions") > 0).select(
        "brand", F.col("sessions").cast("long"), F.col("minutes").cast("long"),
        F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
        F.col("creators").cast("long"), ratio("gmv", "sessions").alias("gmv_per_session"))


def content_daily_14d(t: Tables, p: Period = LAST_14) -> DataFrame:
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1,),
                              columns=("gmv_video", "gmv_live", "gmv_card"))
    return b.select("brand", F.col("ref_date").alias("date"), "gmv", "orders", "gmv_video",
                    "gmv_live", "gmv_card")


# DuckDB statements of content queries (same tables as views); tests compare them with the queries.
CHANNEL_FUNNEL_SQL = """
with g as (
  select sum(impressions) as impressions, sum(page_views) as page_views,
         sum(items_sold) as items_sold
  from product_daily
  where brand = 'aurel' and ref_date between date '2026-03-01' and date '2026-03-31'
)
select impressions, page_views, items_sold,
  case when impressions <> 0 then 100.0 * page_views / impressions end as ctr_pct,
  case when page_views <> 0 then 100.0 * items_sold / page_views end as cvr_pct
from g
"""

LIVE_SESSIONS_30D_SQL = """
with g as (
  select brand, sum(live_sessions) as sessions, sum(live_minutes) as minutes, sum(gmv) as gmv,
         sum(orders) as orders, count(distinct creator_handle) as creators
  from creator_daily
  where content_type = 'live' and ref_date between date '2026-06-01' and date '2026-06-30'
  group by brand
)
select brand, sessions, minutes, gmv, orders, creators,
  case when sessions <> 0 then gmv / sessions end as gmv_per_session
from g where sessions > 0
"""

AVAILABLE_MONTHS_SQL = """
select distinct cast(date_trunc('month', ref_date) as date) as month from creator_daily
where brand = 'aurel'
"""

TOP_CREATORS_SQL = """
with c as (select *, coalesce(gmv, 0) as g from creator_daily),
m as (
  select brand, cast(date_trunc('month', ref_date) as date) as month, creator_handle,
         sum(g) as gmv, sum(orders) as orders
  from c group by all having sum(g) <> 0
), mr as (
  select 'month' as list, brand, month, creator_handle, gmv, orders,
         row_number() over (partition by brand, month order by gmv desc, creator_handle) as rank
  from m
), r as (
  select creator_handle, sum(g) as gmv, sum(orders) as orders from c
  where ref_date between date '2026-06-24' and date '2026-06-30'
  group by all having sum(g) <> 0
), rr as (
  select 'last7', null::varchar, null::date, creator_handle, gmv, orders,
         row_number() over (order by gmv desc, creator_handle) as rank from r
)
select * from mr where rank <= 5 union all select * from rr where rank <= 30
"""

CONTENT_DAILY_14D_SQL = """
select brand, ref_date as date, gmv, orders, gmv_video, gmv_live, gmv_card from brand_daily
where marketplace_id = 1 and ref_date between date '2026-06-17' and date '2026-06-30'
  and brand in (select brand_key from shops where active)
qualify row_number() over (partition by ref_date, marketplace_id, brand
                           order by loaded_at desc nulls last, gmv desc nulls last,
                                    orders desc nulls last) = 1
"""

BRAND_DETAIL_MONTH_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-03-01' and date '2026-03-31' and marketplace_id = 1
    and brand = 'aurel' and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), d as (
  select sum(gmv) as gmv, sum(orders) as orders, sum(page_views) as pv,
    sum(orders) filter (where visitors > 0) as vo, sum(visitors) filter (where visitors > 0) as vv
  from b
), c as (
  select count(distinct creator_handle) as creators, sum(gmv) as cg,
    sum(live_sessions) as live_sessions, sum(gmv) filter (where content_type = 'live') as lg
  from creator_daily
  where brand = 'aurel' and ref_date between date '2026-03-01' and date '2026-03-31'
)
select gmv, orders, case when vv <> 0 then 100.0 * vo / vv end as conversion_pct,
  case when pv <> 0 then cast(gmv as double) / pv end as gmv_per_view, creators,
  case when creators <> 0 then cast(cg as double) / creators end as gmv_per_creator,
  live_sessions, case when cg <> 0 then 100.0 * cast(lg as double) / cast(cg as double) end
    as live_gmv_share
from d, c
"""


def creator_days(t: Tables, run_date: dt.date = dt.date(2026, 7, 1)) -> DataFrame:
    """Channel-1 creator fact: sales, views and lives per closed day, active brand and creator
    (handles exactly as written). All rows of a key add up; a missing measure counts as 0."""
    rows = (t.creator_daily.filter(F.col("ref_date") < F.lit(run_date))
            .join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi"))

    def of(kind: str, measure: str) -> Column:
        return sum0(F.when(F.col("content_type") == kind, F.col(measure)))

    return rows.groupBy(F.col("ref_date").alias("date"), "brand",
                        F.col("creator_handle").alias("creator")).agg(
        sum0("gmv").cast("decimal(28,2)").alias("gmv_total"),
        of("video", "gmv").cast("decimal(28,2)").alias("gmv_video"),
        of("live", "gmv").cast("decimal(28,2)").alias("gmv_live"),
        of("video", "views").alias("views_video"), sum0("orders").alias("orders"),
        sum0("live_sessions").alias("live_sessions"))


CREATOR_DAY_FACT_SQL = """
select ref_date as date, brand, creator_handle as creator, coalesce(sum(gmv), 0),
  coalesce(sum(gmv) filter (where content_type = 'video'), 0),
  coalesce(sum(gmv) filter (where content_type = 'live'), 0),
  coalesce(sum(views) filter (where content_type = 'video'), 0), coalesce(sum(orders), 0),
  coalesce(sum(live_sessions), 0)
from creator_daily
where brand in (select brand_key from shops where active) and ref_date < date '2026-07-01'
group by all
"""
