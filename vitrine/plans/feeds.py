"""Channels 1 and 2: daily source loads and the order feed.

* ``brand_daily`` holds one row per *load* of a (day, channel, brand); a day can be restated weeks
  later. The served value of a key is its latest load (ties: larger gmv, then orders; nulls last),
  optionally as it stood at an earlier instant ``as_of`` (loads strictly before it).
* ``shop_orders`` holds one row per received *version* of an order; the current version is the one
  with the latest ``updated_at`` (nulls last), then the largest ``row_id``.

Brand scope comes from the shops dimension (a fixed, small table: broadcast is safe).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, money_ratio, utc_ts
from vitrine.functions.lookups import VIDEO_ELIGIBLE, VIDEO_KNOWN
from vitrine.operators.dedup import earliest_ts_nulls_last, latest_per_key, smallest
from vitrine.sources.tables import Tables


def _d(x: str | dt.date | None) -> dt.date | None:
    if x is None or isinstance(x, dt.date):
        return x
    return dt.date.fromisoformat(x)


def in_scope(df: DataFrame, t: Tables, brand_col: str = "brand") -> DataFrame:
    """Rows of active shops' brands, with their ``loja_id``."""
    shops = t.active_shops.select(F.col("brand").alias(brand_col), "loja_id")
    return df.join(F.broadcast(shops), brand_col)


DAILY_KEY = ("ref_date", "marketplace_id", "brand")
DAILY_PICK = ("loaded_at", "gmv", "orders")


def latest_daily_loads(t: Tables, d0: str | dt.date | None = None, d1: str | dt.date | None = None,
                       as_of: str | None = None, active_only: bool = True,
                       marketplaces: tuple[int, ...] | None = None,
                       columns: tuple[str, ...] | None = None) -> DataFrame:
    """Latest load per (ref_date, marketplace_id, brand), plus loja_id.

    ``columns`` names the measures a caller needs besides the key, load time, gmv and orders; only
    those are read (the whole row travels inside the latest-version pick, so narrowing it first is
    what lets Parquet skip the other columns). ``as_of`` is a UTC instant
    ('2026-04-01T00:00:00Z'): only loads strictly before it count."""
    bd = t.brand_daily
    if columns is not None:
        keep = list(dict.fromkeys((*DAILY_KEY, *DAILY_PICK, *columns)))
        bd = bd.select(*keep)
    d0, d1 = _d(d0), _d(d1)
    if d0 is not None:
        bd = bd.filter(F.col("ref_date") >= F.lit(d0))
    if d1 is not None:
        bd = bd.filter(F.col("ref_date") <= F.lit(d1))
    if as_of is not None:
        bd = bd.filter(F.col("loaded_at") < utc_ts(as_of))
    if marketplaces is not None:
        bd = bd.filter(F.col("marketplace_id").isin(*marketplaces))
    if active_only:
        bd = bd.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")
    latest = latest_per_key(bd, list(DAILY_KEY), [F.col(c) for c in DAILY_PICK])
    shops = t.active_shops.select("brand", "loja_id")
    return latest.join(F.broadcast(shops), "brand", "inner" if active_only else "left")


def served_daily_rows(t: Tables, d0: str | dt.date, d1: str | dt.date,
                      as_of: str | None = None) -> DataFrame:
    """The served daily rows: date, loja_id, marketplace_id, gmv, orders, visitors, ad_spend."""
    b = latest_daily_loads(t, d0, d1, as_of, columns=("visitors", "ad_spend"))
    return b.select(F.col("ref_date").alias("date"), "loja_id", "marketplace_id", "gmv", "orders",
                    F.nullif(F.col("visitors"), F.lit(0)).alias("visitors"), "ad_spend")


def latest_order_versions(orders: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    return latest_per_key(orders, list(keys), [F.col("updated_at"), F.col("row_id")])


def first_order_versions(orders: DataFrame, keys: tuple[str, ...] = ("order_id",)) -> DataFrame:
    return latest_per_key(orders, list(keys),
                          [earliest_ts_nulls_last("updated_at"), smallest("row_id")])


def video_daily_gmv(t: Tables, d0: str | dt.date | None = None, d1: str | dt.date | None = None,
                    active_only: bool = True, loads: DataFrame | None = None) -> DataFrame:
    """Daily channel-1 GMV per brand from the order feed's current versions, with status counters;
    the order count falls back to the latest daily load when that has one. ``loads`` may pass the
    latest channel-1 loads when the caller already has them."""
    o = t.shop_orders.filter(F.col("marketplace_id") == 1)
    d0, d1 = _d(d0), _d(d1)
    day = F.to_date("created_at")
    if d0 is not None:
        o = o.filter(day >= F.lit(d0))
    if d1 is not None:
        o = o.filter(day <= F.lit(d1))
    if active_only:
        o = o.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")
    cur = latest_order_versions(o)
    status = F.col("order_status")
    eligible = status.isin(*VIDEO_ELIGIBLE)
    g = cur.groupBy(F.to_date("created_at").alias("date"), "brand").agg(
        F.coalesce(F.sum(F.when(eligible, F.col("sub_total"))), F.lit(0))
        .cast("decimal(24,2)").alias("gmv"),
        count_if(eligible).cast("long").alias("orders_eligible"),
        count_if(status.isNull() | ~status.isin(*VIDEO_KNOWN)).cast("long").alias("unexpected"),
        count_if(eligible & F.col("sub_total").isNull()).cast("long")
        .alias("eligible_null_subtotal"))
    if loads is None:
        loads = latest_daily_loads(t, d0, d1, active_only=active_only, marketplaces=(1,),
                                   columns=())
    loads = loads.select(F.col("ref_date").alias("date"), "brand",
                         F.col("orders").alias("_bd_orders"))
    j = g.join(loads, ["date", "brand"], "left")
    orders = F.coalesce(F.col("_bd_orders"), F.col("orders_eligible")).cast("long")
    return j.select("date", "brand", "gmv", "orders_eligible", "unexpected",
                    "eligible_null_subtotal", orders.alias("orders"),
                    money_ratio("gmv", orders).alias("avg_ticket"))


def status_transitions(t: Tables) -> DataFrame:
    """Status drift between each order's first and latest versions, per channel."""
    o = t.shop_orders
    keys = ("marketplace_id", "order_id")
    first = first_order_versions(o, keys).select(*keys, F.col("order_status").alias("from_status"))
    last = latest_order_versions(o, keys).select(*keys, F.col("order_status").alias("to_status"))
    n = o.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    j = first.join(last, list(keys)).join(n, list(keys))
    return (j.filter((F.col("_versions") >= 2)
                     & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("marketplace_id", "from_status", "to_status")
            .agg(F.count(F.lit(1)).cast("long").alias("orders")))


# DuckDB statement of the channel-1 daily GMV (same tables as views); a test compares it with
# video_daily_gmv. The ticket is rounded half-up on exact cents (DuckDB divides decimals as doubles).
VIDEO_DAILY_GMV_SQL = """
with o as (
  select * from shop_orders
  where marketplace_id = 1 and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), g as (
  select cast(created_at as date) as date, brand,
    coalesce(sum(sub_total) filter (where order_status in ('COMPLETED','DELIVERED','IN_TRANSIT')), 0)
      as gmv,
    count(*) filter (where order_status in ('COMPLETED','DELIVERED','IN_TRANSIT')) as orders_eligible,
    count(*) filter (where order_status is null
                     or order_status not in ('COMPLETED','DELIVERED','IN_TRANSIT','CANCELLED'))
      as unexpected,
    count(*) filter (where order_status in ('COMPLETED','DELIVERED','IN_TRANSIT')
                     and sub_total is null) as eligible_null_subtotal
  from o group by all
), b as (
  select ref_date, brand, orders from brand_daily
  where marketplace_id = 1 and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
)
select g.date, g.brand, g.gmv, g.orders_eligible, g.unexpected, g.eligible_null_subtotal,
  coalesce(b.orders, g.orders_eligible) as orders,
  case when coalesce(b.orders, g.orders_eligible) <> 0
       then ((cast(round(g.gmv * 100) as hugeint) * 2 + coalesce(b.orders, g.orders_eligible))
             // (2 * coalesce(b.orders, g.orders_eligible))) / 100.0 end as avg_ticket
from g left join b on b.ref_date = g.date and b.brand = g.brand
"""

STATUS_TRANSITIONS_SQL = """
with f as (
  select marketplace_id, order_id, order_status as from_status from shop_orders
  qualify row_number() over (partition by marketplace_id, order_id
                             order by updated_at asc nulls last, row_id asc) = 1
), l as (
  select marketplace_id, order_id, order_status as to_status from shop_orders
  qualify row_number() over (partition by marketplace_id, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), n as (select marketplace_id, order_id, count(*) as versions from shop_orders group by all)
select f.marketplace_id, from_status, to_status, count(*) as orders
from f join l using (marketplace_id, order_id) join n using (marketplace_id, order_id)
where versions >= 2 and from_status is distinct from to_status
group by all
"""
