"""Regional daily fact (sales by Brazilian state) for channels 2 and 3, its load and its queries.

Channel 3 takes the state name of each winning-file order and maps the exact official name to its
code (anything else is 'XX'). Channel 2 joins each current order version to the latest shipment
(state) and latest shipping cost of its shipment id. Coverage counters record how many eligible
orders resolved a state or a cost, so every query can state its fill rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, pct
from vitrine.functions.lookups import REGION_CODES, UNKNOWN_STATE, state_code
from vitrine.operators.dedup import latest_per_key
from vitrine.operators.publish import VersionedTable, append_rows
from vitrine.plans import bazaar as B
from vitrine.plans import feeds as FD
from vitrine.plans.period import MARCH_2026, Period
from vitrine.sources.tables import Tables

REGIONAL_KEY = ("date", "marketplace_id", "loja_id", "uf")
REGIONAL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("date", "date"), ("marketplace_id", "int"), ("loja_id", "int"), ("uf", "string"),
    ("gmv", "decimal(24,2)"), ("orders", "bigint"), ("units_sold", "bigint"),
    ("canceled_orders", "bigint"), ("returned_orders", "bigint"),
    ("shipping_cost", "decimal(24,2)"), ("uf_resolved", "bigint"), ("uf_eligible", "bigint"),
    ("cost_resolved", "bigint"), ("cost_eligible", "bigint"))
LEVEL_OK, LEVEL_PARTIAL = 80.0, 50.0


def regional_fact_channel3_from(orders: DataFrame, t: Tables) -> DataFrame:
    o = FD.in_scope(orders, t)
    live = ~F.col("canceled")
    uf = state_code("state")
    g = o.withColumn("uf", uf).groupBy("date", "loja_id", "uf").agg(
        F.coalesce(F.sum(F.when(live, F.col("amount"))), F.lit(0)).cast("decimal(24,2)").alias("gmv"),
        count_if(live).cast("long").alias("orders"),
        F.coalesce(F.sum(F.when(live, F.col("units"))), F.lit(0)).cast("long").alias("units_sold"),
        count_if(F.col("canceled")).cast("long").alias("canceled_orders"),
        count_if(F.col("returned")).cast("long").alias("returned_orders"),
        *[F.sum(c).cast("decimal(24,2)").alias(c)
          for c in ("buyer_paid_shipping", "estimated_shipping", "reverse_shipping")],
        count_if(F.col("uf") != UNKNOWN_STATE).cast("long").alias("uf_resolved"),
        F.count(F.lit(1)).cast("long").alias("uf_eligible"))
    return g.select("date", F.lit(3).alias("marketplace_id"), "loja_id", "uf", "gmv", "orders",
                    "units_sold", "canceled_orders", "returned_orders", "buyer_paid_shipping",
                    "estimated_shipping", "reverse_shipping", "uf_resolved", "uf_eligible")


def regional_fact_channel3(t: Tables) -> DataFrame:
    return regional_fact_channel3_from(B.orders_of(t), t)


def classic_orders(t: Tables, statuses: tuple[str, ...] | None = ("paid", "cancelled"),
                   active_only: bool = True) -> DataFrame:
    """Current version of each channel-2 order (per brand and order id)."""
    o = t.shop_orders.filter(F.col("marketplace_id") == 2)
    cur = FD.latest_order_versions(o, ("brand", "order_id"))
    if statuses is not None:
        cur = cur.filter(F.col("order_status").isin(*statuses))
    if active_only:
        cur = FD.in_scope(cur, t)
    return cur


def latest_shipments(shipments: DataFrame) -> DataFrame:
    return latest_per_key(shipments, ["brand", "shipment_id"],
                          [F.col("last_updated"), F.col("receiver_state")])


def latest_costs(costs: DataFrame) -> DataFrame:
    return latest_per_key(costs, ["brand", "shipment_id"],
                          [F.col("loaded_at"), F.col("sender_cost")])


def state_from_receiver(c: str | Column) -> Column:
    x = F.upper(F.col(c) if isinstance(c, str) else c)
    return F.regexp_replace(x, r"^BR-", "")


def classic_orders_resolved(t: Tables, active_only: bool = True,
                            statuses: tuple[str, ...] | None = ("paid", "cancelled")) -> DataFrame:
    o = classic_orders(t, statuses, active_only)
    sh = latest_shipments(t.shipments).select(
        "brand", F.col("shipment_id").alias("shipping_id"), "receiver_state",
        F.lit(True).alias("_has_shipment"))
    co = latest_costs(t.shipment_costs).select(
        "brand", F.col("shipment_id").alias("shipping_id"), "sender_cost")
    j = o.join(sh, ["brand", "shipping_id"], "left").join(co, ["brand", "shipping_id"], "left")
    uf = F.when(F.col("shipping_id").isNotNull() & F.col("_has_shipment").isNotNull()
                & F.col("receiver_state").isNotNull(), state_from_receiver("receiver_state"))
    return j.withColumn("uf", F.coalesce(uf, F.lit(UNKNOWN_STATE)))


def regional_fact_channel2(t: Tables) -> DataFrame:
    j = classic_orders_resolved(t)
    paid = F.col("order_status") == "paid"
    cost_ok = paid & F.col("sender_cost").isNotNull()
    g = j.groupBy(F.to_date("created_at").alias("date"), "loja_id", "uf").agg(
        F.coalesce(F.sum(F.when(paid, F.col("total_amount"))), F.lit(0)).cast("decimal(24,2)")
        .alias("gmv"),
        count_if(paid).cast("long").alias("orders"),
        count_if(F.col("order_status") == "cancelled").cast("long").alias("canceled_orders"),
        F.sum(F.when(cost_ok, F.col("sender_cost"))).cast("decimal(24,2)").alias("shipping_cost"),
        count_if(paid & (F.col("uf") != UNKNOWN_STATE)).cast("long").alias("uf_resolved"),
        count_if(paid).cast("long").alias("uf_eligible"),
        count_if(cost_ok).cast("long").alias("cost_resolved"),
        count_if(paid).cast("long").alias("cost_eligible"))
    return g.select("date", F.lit(2).alias("marketplace_id"), "loja_id", "uf", "gmv", "orders",
                    "canceled_orders", "shipping_cost", "uf_resolved", "uf_eligible",
                    "cost_resolved", "cost_eligible")


def regional_rows_from(ch3: DataFrame, ch2: DataFrame) -> DataFrame:
    a = ch3.select(*REGIONAL_KEY, "gmv", "orders", "units_sold", "canceled_orders",
                   "returned_orders", F.lit(None).cast("decimal(24,2)").alias("shipping_cost"),
                   "uf_resolved", "uf_eligible", F.lit(None).cast("long").alias("cost_resolved"),
                   F.lit(None).cast("long").alias("cost_eligible"))
    b = ch2.select(*REGIONAL_KEY, "gmv", "orders", F.lit(0).cast("long").alias("units_sold"),
                   "canceled_orders", F.lit(0).cast("long").alias("returned_orders"),
                   "shipping_cost", "uf_resolved", "uf_eligible", "cost_resolved", "cost_eligible")
    return a.unionByName(b).select(*[F.col(c).cast(d).alias(c) for c, d in REGIONAL_COLUMNS])


def regional_daily_rows(t: Tables) -> DataFrame:
    """Both channels' regional rows (a session snapshot: the regional queries read it)."""
    return t.snapshot("regional_daily",
                      lambda: regional_rows_from(regional_fact_channel3(t),
                                                 regional_fact_channel2(t)))


# ----------------------------------------------------------------------------- load


def regional_staging_checks(rows: DataFrame) -> DataFrame:
    """Staging checks of a regional batch: one row per check with offending rows."""
    agg = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.greatest(*[F.col(k).isNull() for k in REGIONAL_KEY])).alias("null_key"),
        count_if((F.col("uf_resolved") > F.col("uf_eligible"))
                 | F.coalesce(F.col("cost_resolved") > F.col("cost_eligible"), F.lit(False)))
        .alias("resolved_gt_eligible"))
    dup = (rows.groupBy(*REGIONAL_KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
           .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("duplicate_key")))
    checks = agg.select(
        F.explode(F.array(
            F.struct(F.lit("not_empty").alias("check"),
                     F.when(F.col("rows") == 0, 1).otherwise(0).cast("long").alias("failed")),
            F.struct(F.lit("null_key").alias("check"),
                     F.col("null_key").cast("long").alias("failed")),
            F.struct(F.lit("resolved_le_eligible").alias("check"),
                     F.col("resolved_gt_eligible").cast("long").alias("failed")))).alias("c")
    ).select("c.*")
    return checks.unionByName(dup.select(F.lit("duplicate_key").alias("check"),
                                         F.col("duplicate_key").cast("long").alias("failed")))


def regional_source_reconciliation(t: Tables, rows: DataFrame, tolerance: float = 0.01
                                   ) -> DataFrame:
    """GMV per channel of the regional rows against the source orders, within ``tolerance``."""
    src3 = FD.in_scope(B.orders_of(t), t).filter(~F.col("canceled")).agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("source_gmv")).withColumn("marketplace_id",
                                                                              F.lit(3))
    src2 = classic_orders(t).filter(F.col("order_status") == "paid").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("source_gmv")).withColumn(
        "marketplace_id", F.lit(2))
    fact = rows.groupBy("marketplace_id").agg(F.sum("gmv").alias("fact_gmv"))
    j = src3.unionByName(src2).join(fact, "marketplace_id", "full_outer")
    diff = F.abs(F.coalesce(F.col("fact_gmv"), F.lit(0)) - F.coalesce(F.col("source_gmv"), F.lit(0)))
    return j.select("marketplace_id", F.col("source_gmv").cast("decimal(24,2)"),
                    F.col("fact_gmv").cast("decimal(24,2)"), (diff <= tolerance).alias("ok"))


class RegionalLoadRejected(RuntimeError):
    pass


def load_regional(t: Tables, target: VersionedTable, audit_root: str) -> dict:
    """Build, check, reconcile, then write the regional fact in one step (or nothing)."""
    spark = t.spark
    started = dt.datetime.now(dt.timezone.utc)
    record = {"job": "regional_daily", "started_at": started, "finished_at": None, "rows": 0,
              "error": None}
    try:
        rows = regional_daily_rows(t).cache()
        bad_checks = regional_staging_checks(rows).filter(F.col("failed") > 0).collect()
        if bad_checks:
            raise RegionalLoadRejected(f"staging checks failed: {[r['check'] for r in bad_checks]}")
        bad_recon = regional_source_reconciliation(t, rows).filter(~F.col("ok")).collect()
        if bad_recon:
            raise RegionalLoadRejected(
                f"source reconciliation failed for channels {[r['marketplace_id'] for r in bad_recon]}")
        path = target.publish(rows.repartition("marketplace_id"), partition_by=("marketplace_id",))
        record["rows"] = spark.read.parquet(path).count()
        rows.unpersist()
    except Exception as exc:
        record["error"] = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        record["finished_at"] = dt.datetime.now(dt.timezone.utc)
        schema = "job STRING, started_at TIMESTAMP, finished_at TIMESTAMP, rows BIGINT, error STRING"
        append_rows(spark.createDataFrame([record], schema), f"{audit_root}/runs")
    return record


# ----------------------------------------------------------------------------- queries


def fill_level(fill_pct: Column) -> Column:
    return (F.when(fill_pct.isNull(), F.lit("not_applicable"))
            .when(fill_pct >= LEVEL_OK, F.lit("ok"))
            .when(fill_pct >= LEVEL_PARTIAL, F.lit("partial")).otherwise(F.lit("low")))


def rounded_fill(num: str, den: str) -> Column:
    return F.round(pct(num, den), 2)


def validate_states(codes: tuple[str, ...] | None) -> tuple[str, ...] | None:
    if codes is None:
        return None
    up = tuple(c.strip().upper() for c in codes)
    unknown = [c for c in up if c not in REGION_CODES]
    if unknown:
        raise ValueError(f"unknown state codes: {unknown}")
    return up


def _scoped(r: DataFrame, p: Period, marketplaces: tuple[int, ...],
            states: tuple[str, ...] | None = None) -> DataFrame:
    r = r.filter(F.col("date").between(F.lit(p.start), F.lit(p.end))
                 & F.col("marketplace_id").isin(*marketplaces))
    states = validate_states(states)
    if states is not None:
        r = r.filter(F.col("uf").isin(*states))
    return r


def region_summary(r: DataFrame, p: Period = MARCH_2026, marketplaces: tuple[int, ...] = (2, 3),
                   states: tuple[str, ...] | None = None) -> DataFrame:
    """One row: sales, states with sales, state fill rate, cost coverage and coverage level."""
    s = _scoped(r, p, marketplaces, states)
    g = s.agg(
        F.coalesce(F.sum("gmv"), F.lit(0)).cast("decimal(28,2)").alias("gmv"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).cast("long").alias("units_sold"),
        F.count_distinct(F.when((F.col("uf") != UNKNOWN_STATE) & (F.col("orders") > 0),
                                F.col("uf"))).cast("long").alias("states_with_sales"),
        F.sum("uf_resolved").alias("_ur"), F.sum("uf_eligible").alias("_ue"),
        F.sum("cost_resolved").alias("_cr"), F.sum("cost_eligible").alias("_ce"))
    fill = rounded_fill("_ur", "_ue")
    level = fill_level(fill)
    return g.select("gmv", "orders", "units_sold", "states_with_sales", fill.alias("uf_fill_pct"),
                    rounded_fill("_cr", "_ce").alias("cost_coverage_pct"), level.alias("level"),
                    level.isin("partial", "low").alias("warning"))


def region_by_state(r: DataFrame, p: Period = MARCH_2026,
                    marketplaces: tuple[int, ...] = (2, 3)) -> DataFrame:
    s = _scoped(r, p, marketplaces)
    g = s.groupBy("uf").agg(F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"))
    # One row per state code (at most 28 rows): whole-table windows are cheap here.
    all_w = Window.partitionBy(F.lit(1))
    known = F.col("uf") != UNKNOWN_STATE
    top = F.max(F.when(known, F.col("gmv"))).over(all_w)
    rank = F.row_number().over(Window.partitionBy(known).orderBy(F.col("gmv").desc(), "uf"))
    return g.select("uf", F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
                    pct("gmv", F.sum("gmv").over(all_w)).alias("share_pct"),
                    F.when(known & (top != 0), F.col("gmv").cast("double") / top.cast("double"))
                    .alias("intensity"),
                    F.when(known, rank).cast("int").alias("rank"))


def region_by_brand_channel(r: DataFrame, t: Tables, p: Period = MARCH_2026) -> DataFrame:
    s = r.filter(F.col("date").between(F.lit(p.start), F.lit(p.end)))
    shops = t.read("shops").select(F.col("brand_key").alias("brand"), "loja_id")
    g = s.join(F.broadcast(shops), "loja_id").groupBy("brand", "marketplace_id").agg(
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"),
        F.sum("uf_resolved").alias("_ur"), F.sum("uf_eligible").alias("_ue"))
    fill = rounded_fill("_ur", "_ue")
    return g.select("brand", "marketplace_id", F.col("gmv").cast("decimal(28,2)"),
                    F.col("orders").cast("long"), fill.alias("uf_fill_pct"),
                    fill_level(fill).alias("level"))


def region_trend(r: DataFrame, p: Period = Period.of("2026-01-01", "2026-06-30"),
                 marketplaces: tuple[int, ...] = (2, 3)) -> DataFrame:
    s = _scoped(r, p, marketplaces)
    g = s.groupBy("date").agg(F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"),
                              F.sum("uf_resolved").alias("_ur"), F.sum("uf_eligible").alias("_ue"))
    return g.select("date", F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
                    rounded_fill("_ur", "_ue").alias("uf_fill_pct"))


def regional_scope(r: DataFrame, f: DataFrame, p: Period = MARCH_2026) -> DataFrame:
    """Share of each channel's daily-fact GMV that the regional fact covers."""
    cur = F.col("date").between(F.lit(p.start), F.lit(p.end))
    reg = r.filter(cur).groupBy("marketplace_id").agg(F.sum("gmv").alias("regional_gmv"))
    tot = f.filter(cur).groupBy("marketplace_id").agg(F.sum("gmv").alias("total_gmv"))
    channels = t_channels(r.sparkSession)
    j = channels.join(reg, "marketplace_id", "left").join(tot, "marketplace_id", "left")
    return j.select("marketplace_id", F.col("regional_gmv").cast("decimal(28,2)"),
                    F.col("total_gmv").cast("decimal(28,2)"),
                    pct("regional_gmv", "total_gmv").alias("coverage_pct"),
                    F.col("regional_gmv").isNotNull().alias("covered"))


def t_channels(spark) -> DataFrame:
    return spark.createDataFrame([(1,), (2,), (3,)], "marketplace_id INT")


# ----------------------------------------------------------------------------- shipping audits


def shipping_coverage_class(t: Tables) -> DataFrame:
    """How each paid channel-2 order's shipping data resolves, per brand and month."""
    o = classic_orders(t, statuses=("paid",), active_only=False)
    sh = t.shipments.groupBy("brand", F.col("shipment_id").alias("shipping_id")).agg(
        F.count(F.lit(1)).alias("_n_sh"), F.count("receiver_state").alias("_n_state"))
    co = t.shipment_costs.groupBy("brand", F.col("shipment_id").alias("shipping_id")).agg(
        F.count("sender_cost").alias("_n_cost"))
    j = o.join(sh, ["brand", "shipping_id"], "left").join(co, ["brand", "shipping_id"], "left")
    cls = (F.when(F.col("shipping_id").isNull(), F.lit("no_shipping_id"))
           .when(F.col("_n_sh").isNull(), F.lit("no_shipment"))
           .when(F.col("_n_state") == 0, F.lit("no_state"))
           .when(F.coalesce(F.col("_n_cost"), F.lit(0)) == 0, F.lit("no_cost"))
           .otherwise(F.lit("full")))
    return j.groupBy("brand", F.trunc(F.to_date("created_at"), "month").alias("month"),
                     cls.alias("class")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("total_amount").cast("decimal(24,2)").alias("gmv"))


def join_fanout_audit(t: Tables) -> DataFrame:
    """Duplicated lookup keys, ambiguous matches and GMV inflated by a plain join, per lookup."""
    o = classic_orders(t, statuses=("paid",), active_only=False).select(
        "brand", "order_id", "shipping_id", "total_amount")
    out = None
    for name, table in (("shipments", t.shipments), ("shipment_costs", t.shipment_costs)):
        keys = table.groupBy("brand", F.col("shipment_id").alias("shipping_id")).agg(
            F.count(F.lit(1)).alias("n"))
        dup = keys.filter(F.col("n") > 1).agg(
            F.count(F.lit(1)).alias("dup_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("dup_rows"))
        j = o.join(keys, ["brand", "shipping_id"], "left")
        money = j.agg(
            count_if(F.col("n") > 1).alias("ambiguous_orders"),
            F.sum("total_amount").alias("gmv_before"),
            F.sum(F.col("total_amount") * F.coalesce(F.col("n"), F.lit(1))).alias("gmv_after"))
        row = dup.withColumn("_k", F.lit(1)).join(money.withColumn("_k", F.lit(1)), "_k").select(
            F.lit(name).alias("lookup"), F.col("dup_keys").cast("long"),
            F.col("dup_rows").cast("long"), F.col("ambiguous_orders").cast("long"),
            F.col("gmv_before").cast("decimal(24,2)"), F.col("gmv_after").cast("decimal(24,2)"))
        out = row if out is None else out.unionByName(row)
    return out


def orphan_children(t: Tables) -> DataFrame:
    """Shipping rows without a parent order, parents without any child, brand mismatches."""
    parents = (t.shop_orders.filter((F.col("marketplace_id") == 2) & F.col("shipping_id").isNotNull())
               .select("brand", F.col("shipping_id").alias("shipment_id")).distinct())
    parent_ids = parents.select("shipment_id").distinct()
    kids = (t.shipments.select("brand", "shipment_id")
            .unionByName(t.shipment_costs.select("brand", "shipment_id")))

    def orphans(df: DataFrame) -> DataFrame:
        return df.join(parent_ids, "shipment_id", "left_anti")

    mismatch = (kids.join(parent_ids, "shipment_id", "left_semi")
                .join(parents, ["brand", "shipment_id"], "left_anti"))
    childless = parents.join(kids.select("brand", "shipment_id").distinct(),
                             ["brand", "shipment_id"], "left_anti")
    counts = [
        ("shipment_orphan", orphans(t.shipments)),
        ("cost_orphan", orphans(t.shipment_costs)),
        ("brand_mismatch", mismatch),
        ("childless_parent", childless),
    ]
    out = None
    for name, df in counts:
        c = df.agg(F.count(F.lit(1)).cast("long").alias("count")).select(
            F.lit(name).alias("check"), "count")
        out = c if out is None else out.unionByName(c)
    return out


def coverage_versions(t: Tables, v1: DataFrame, v2: DataFrame) -> DataFrame:
    """State coverage of paid channel-2 orders under two versions of the shipments lookup."""
    o = classic_orders(t, statuses=("paid",))

    def resolved(v: DataFrame, flag: str) -> DataFrame:
        return (v.filter(F.col("receiver_state").isNotNull())
                .select("brand", F.col("shipment_id").alias("shipping_id")).distinct()
                .withColumn(flag, F.lit(True)))

    j = (o.join(resolved(v1, "_r1"), ["brand", "shipping_id"], "left")
         .join(resolved(v2, "_r2"), ["brand", "shipping_id"], "left"))
    r1 = F.coalesce(F.col("_r1"), F.lit(False))
    r2 = F.coalesce(F.col("_r2"), F.lit(False))
    return j.groupBy("brand").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), count_if(r1).cast("long").alias("resolved_v1"),
        count_if(r2).cast("long").alias("resolved_v2"),
        count_if(r2 & ~r1).cast("long").alias("recoverable"),
        F.sum(F.when(r2 & ~r1, F.col("total_amount"))).cast("decimal(24,2)")
        .alias("recoverable_gmv"))


# DuckDB statement of the channel-2 regional fact (tables as views); a test compares it with
# regional_fact_channel2.
REGIONAL_FACT_CHANNEL2_SQL = """
with o as (
  select * from shop_orders where marketplace_id = 2
  qualify row_number() over (partition by brand, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), o2 as (
  select o.*, s.loja_id from o join shops s on s.brand_key = o.brand and s.active
  where o.order_status in ('paid', 'cancelled')
), sh as (
  select * from shipments
  qualify row_number() over (partition by brand, shipment_id
                             order by last_updated desc nulls last,
                                      receiver_state desc nulls last) = 1
), co as (
  select * from shipment_costs
  qualify row_number() over (partition by brand, shipment_id
                             order by loaded_at desc nulls last, sender_cost desc nulls last) = 1
), j as (
  select o2.*, co.sender_cost,
    case when o2.shipping_id is not null and sh.shipment_id is not null
              and sh.receiver_state is not null
         then regexp_replace(upper(sh.receiver_state), '^BR-', '') else 'XX' end as uf
  from o2
  left join sh on sh.brand = o2.brand and sh.shipment_id = o2.shipping_id
  left join co on co.brand = o2.brand and co.shipment_id = o2.shipping_id
)
select cast(created_at as date) as date, 2 as marketplace_id, loja_id, uf,
  coalesce(sum(total_amount) filter (where order_status = 'paid'), 0) as gmv,
  count(*) filter (where order_status = 'paid') as orders,
  count(*) filter (where order_status = 'cancelled') as canceled_orders,
  sum(sender_cost) filter (where order_status = 'paid') as shipping_cost,
  count(*) filter (where order_status = 'paid' and uf <> 'XX') as uf_resolved,
  count(*) filter (where order_status = 'paid') as uf_eligible,
  count(*) filter (where order_status = 'paid' and sender_cost is not null) as cost_resolved,
  count(*) filter (where order_status = 'paid') as cost_eligible
from j group by all
"""


# DuckDB statement of the channel-3 regional fact from the raw export rows (tables as views); its
# state table is generated from the same lookup. A test compares it with regional_fact_channel3.
REGIONAL_FACT_CHANNEL3_SQL_TEMPLATE = r"""
with states(name, code) as (values {states}),
files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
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
    case when trim(delivery_state) in ('', '-') then null else trim(delivery_state) end as state,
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
  select file_id, brand, oid, st, rs, created, qty, state, mv[2] as amount, mv[3] as bps,
         mv[4] as est, mv[5] as rev
  from v
  where oid is not null and st is not null and created is not null and qty is not null
    and pn is not null and mv[1] is not null and key_rows = 1
    and len(list_filter(list_zip(m, mv), lambda p: p[1] is not null and p[2] is null)) = 0
), w as (
  select *, max(file_id) over (partition by brand, oid) as win from ok
), o as (
  select brand, oid, cast(max(created) as date) as date, max(amount) as amount,
         lower(max(st)) like '%cancel%' as canceled, bool_or(rs is not null) as returned,
         sum(qty) as units, max(state) as state, max(bps) as bps, max(est) as est, max(rev) as rev
  from w where file_id = win group by brand, oid
), s as (
  select o.*, sh.loja_id, coalesce(states.code, 'XX') as uf
  from o join shops sh on sh.brand_key = o.brand and sh.active
  left join states on states.name = o.state
)
select date, 3 as marketplace_id, loja_id, uf,
  coalesce(sum(amount) filter (where not canceled), 0) as gmv,
  count(*) filter (where not canceled) as orders,
  coalesce(sum(units) filter (where not canceled), 0) as units_sold,
  count(*) filter (where canceled) as canceled_orders,
  count(*) filter (where returned) as returned_orders,
  sum(bps) as buyer_paid_shipping, sum(est) as estimated_shipping, sum(rev) as reverse_shipping,
  count(*) filter (where uf <> 'XX') as uf_resolved, count(*) as uf_eligible
from s group by all
"""


def regional_fact_channel3_sql() -> str:
    from vitrine.functions.lookups import STATE_CODES
    values = ", ".join("('{}', '{}')".format(name.replace("'", "''"), code)
                       for name, code in STATE_CODES.items())
    return REGIONAL_FACT_CHANNEL3_SQL_TEMPLATE.replace("{states}", values)


# DuckDB statements of regional queries over a regional_daily_load view.
REGION_SUMMARY_SQL = """
with r as (select * from regional_daily_load
           where date between date '2026-03-01' and date '2026-03-31' and marketplace_id in (2, 3)),
g as (
  select coalesce(sum(gmv), 0) as gmv, coalesce(sum(orders), 0) as orders,
    coalesce(sum(units_sold), 0) as units_sold,
    count(distinct uf) filter (where uf <> 'XX' and orders > 0) as states_with_sales,
    case when sum(uf_eligible) <> 0
         then round(100.0 * sum(uf_resolved) / sum(uf_eligible), 2) end as uf_fill_pct,
    case when sum(cost_eligible) <> 0
         then round(100.0 * sum(cost_resolved) / sum(cost_eligible), 2) end as cost_coverage_pct
  from r
)
select *, case when uf_fill_pct is null then 'not_applicable' when uf_fill_pct >= 80 then 'ok'
               when uf_fill_pct >= 50 then 'partial' else 'low' end as level,
  coalesce(uf_fill_pct < 80, false) as warning
from g
"""

REGION_BY_STATE_SQL = """
with r as (select uf, sum(gmv) as gmv, sum(orders) as orders from regional_daily_load
           where date between date '2026-03-01' and date '2026-03-31' and marketplace_id in (2, 3)
           group by uf)
select uf, gmv, orders,
  case when sum(gmv) over () <> 0 then 100.0 * cast(gmv as double) / sum(gmv) over () end
    as share_pct,
  case when uf <> 'XX' and max(gmv) filter (where uf <> 'XX') over () <> 0
       then cast(gmv as double) / max(gmv) filter (where uf <> 'XX') over () end as intensity,
  case when uf <> 'XX' then row_number() over (partition by uf = 'XX' order by gmv desc, uf) end
    as rank
from r
"""


def over_regional_sql(statement: str) -> str:
    """A statement over a ``regional_daily_load`` view, made self-contained over the source tables
    (channel 3 from its statement, channel 2 from its statement, stacked as the load does)."""
    body = statement.strip()
    rows = (f"regional_daily_load as ("
            f"select date, marketplace_id, loja_id, uf, gmv, orders, units_sold, canceled_orders, "
            f"returned_orders, null::decimal(24,2) as shipping_cost, uf_resolved, uf_eligible, "
            f"null::bigint as cost_resolved, null::bigint as cost_eligible "
            f"from ({regional_fact_channel3_sql()}) union all "
            f"select date, marketplace_id, loja_id, uf, gmv, orders, 0, canceled_orders, 0, "
            f"shipping_cost, uf_resolved, uf_eligible, cost_resolved, cost_eligible "
            f"from ({REGIONAL_FACT_CHANNEL2_SQL}))")
    if body[:4].lower() == "with":
        return f"with {rows},{body[4:]}"
    return f"with {rows}\n{body}"

REGION_TREND_SQL = """
select date, sum(gmv) as gmv, sum(orders) as orders,
  case when sum(uf_eligible) <> 0
       then round(100.0 * sum(uf_resolved) / sum(uf_eligible), 2) end as uf_fill_pct
from regional_daily_load
where date between date '2026-01-01' and date '2026-06-30' and marketplace_id in (2, 3)
group by date
"""

REGION_BY_BRAND_CHANNEL_SQL = """
with g as (
  select s.brand_key as brand, r.marketplace_id, sum(r.gmv) as gmv, sum(r.orders) as orders,
    case when sum(uf_eligible) <> 0
         then round(100.0 * sum(uf_resolved) / sum(uf_eligible), 2) end as uf_fill_pct
  from regional_daily_load r join shops s using (loja_id)
  where r.date between date '2026-03-01' and date '2026-03-31'
  group by all
)
select *, case when uf_fill_pct is null then 'not_applicable' when uf_fill_pct >= 80 then 'ok'
               when uf_fill_pct >= 50 then 'partial' else 'low' end as level
from g
"""

JOIN_FANOUT_AUDIT_SQL = """
with o as (
  select * from shop_orders where marketplace_id = 2
  qualify row_number() over (partition by brand, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), p as (select * from o where order_status = 'paid'),
k as (
  select 'shipments' as lookup, brand, shipment_id, count(*) as n from shipments group by all
  union all
  select 'shipment_costs', brand, shipment_id, count(*) from shipment_costs group by all
), lk as (select distinct lookup from k)
select lk.lookup,
  (select count(*) from k where k.lookup = lk.lookup and n > 1) as dup_keys,
  (select coalesce(sum(n), 0) from k where k.lookup = lk.lookup and n > 1) as dup_rows,
  (select count(*) from p join k on k.lookup = lk.lookup and k.brand = p.brand
     and k.shipment_id = p.shipping_id where k.n > 1) as ambiguous_orders,
  (select sum(total_amount) from p) as gmv_before,
  (select sum(p.total_amount * coalesce(k.n, 1)) from p left join k
     on k.lookup = lk.lookup and k.brand = p.brand and k.shipment_id = p.shipping_id) as gmv_after
from lk
"""

ORPHAN_CHILDREN_SQL = """
with parents as (
  select distinct brand, shipping_id as shipment_id from shop_orders
  where marketplace_id = 2 and shipping_id is not null
), kids as (
  select brand, shipment_id from shipments union all select brand, shipment_id from shipment_costs
)
select 'shipment_orphan' as "check",
  (select count(*) from shipments s
   where s.shipment_id not in (select shipment_id from parents)) as count
union all select 'cost_orphan',
  (select count(*) from shipment_costs s
   where s.shipment_id not in (select shipment_id from parents))
union all select 'brand_mismatch',
  (select count(*) from kids k
   where k.shipment_id in (select shipment_id from parents)
     and not exists (select 1 from parents p where p.brand = k.brand
                     and p.shipment_id = k.shipment_id))
union all select 'childless_parent',
  (select count(*) from parents p
   where not exists (select 1 from kids k where k.brand = p.brand
                     and k.shipment_id = p.shipment_id))
"""

SHIPPING_COVERAGE_CLASS_SQL = """
with o as (
  select * from shop_orders where marketplace_id = 2
  qualify row_number() over (partition by brand, order_id
                             order by updated_at desc nulls last, row_id desc) = 1
), p as (select * from o where order_status = 'paid'),
sh as (select brand, shipment_id, count(*) as n, count(receiver_state) as n_state
       from shipments group by all),
co as (select brand, shipment_id, count(sender_cost) as n_cost from shipment_costs group by all),
c as (
  select p.brand, cast(date_trunc('month', p.created_at) as date) as month, p.total_amount,
    case when p.shipping_id is null then 'no_shipping_id'
         when sh.n is null then 'no_shipment'
         when sh.n_state = 0 then 'no_state'
         when coalesce(co.n_cost, 0) = 0 then 'no_cost' else 'full' end as class
  from p left join sh on sh.brand = p.brand and sh.shipment_id = p.shipping_id
  left join co on co.brand = p.brand and co.shipment_id = p.shipping_id
)
select brand, month, class, count(*) as orders, sum(total_amount) as gmv from c group by all
"""
