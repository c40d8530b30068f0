"""Commercial KPI queries over the daily fact (``f``: daily fact rows with their ``brand``).

Every ratio is recomputed from sums, never averaged across brands; a zero or null denominator gives
null. Current and comparison periods are read in one scan and split with conditional sums.
Brand-level tables (channels × brands) are small and bounded by the shop dimension, so windows over
them (shares of a channel total, ranks) run on those aggregates, never on fact rows.

Every query takes ``brands``. Totals, ranks and counts then cover the chosen brands only. What a brand
is measured against (its channel's total, median or 75th percentile) still comes from all brands, so a
brand's row is the same whichever others are chosen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import change_pct, count_if, pct, ratio, sum_or_null
from vitrine.functions.lookups import ADS_APPLICABLE, COST_APPLICABLE, SHIPPING_APPLICABLE
from vitrine.operators.ranking import nearest_rank, top_k
from vitrine.plans import daily_fact as DF
from vitrine.plans import feeds as FD
from vitrine.plans.period import FEBRUARY_2026, MARCH_2026, Period, resolve_granularity
from vitrine.sources.tables import Tables

TOTAL = "TOTAL"


def fact_with_brand(t: Tables, fact: DataFrame | None = None) -> DataFrame:
    f = DF.daily_fact(t) if fact is None else fact
    shops = t.read("shops").select(F.col("brand_key").alias("brand"), "loja_id")
    return f.join(F.broadcast(shops), "loja_id")


def in_period(p: Period, c: str = "date") -> Column:
    return F.col(c).between(F.lit(p.start), F.lit(p.end))


Brands = Collection[str] | None  # None: every brand


def parse_brands(t: Tables, text: str | None) -> list[str] | None:
    """Brands from a comma-separated choice, sorted; nothing chosen means every brand. Raises
    ValueError for an empty list or a brand that is not in the shop dimension."""
    if not text:
        return None
    chosen = sorted({part.strip() for part in text.split(",")} - {""})
    if not chosen:
        raise ValueError("no brand chosen")
    rows = t.read("shops").filter(F.col("brand_key").isin(*chosen)).select("brand_key").distinct()
    unknown = set(chosen) - {row[0] for row in rows.collect()}
    if unknown:
        raise ValueError(f"unknown brands: {sorted(unknown)}")
    return chosen


def of_brands(df: DataFrame, brands: Brands) -> DataFrame:
    """Rows of the given brands."""
    return df if brands is None else df.filter(F.col("brand").isin(*brands))


def _when(cond: Column, c: str) -> Column:
    return F.when(cond, F.col(c))


def period_totals(t: Tables, p: Period) -> DataFrame:
    """One fact row per brand, channel and period (``p`` and its comparison), dated at the period's
    start and built once per session. Rules over whole periods read these few rows, not the fact."""
    c = p.comparison()
    start = F.when(in_period(p), F.lit(p.start)).when(in_period(c), F.lit(c.start)).alias("date")
    summed = ("gmv", "orders", "canceled_orders", "ad_spend", "ad_revenue", "total_fees",
              "seller_shipping_cost")
    return t.snapshot(f"period_totals_{p.start}_{p.end}", lambda: (
        fact_with_brand(t).filter(in_period(p) | in_period(c)).groupBy("brand", "marketplace_id", start)
        .agg(*[F.sum(x).alias(x) for x in summed])))


# ----------------------------------------------------------------------------- channel totals


def channel_kpis(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Commercial sums per channel; a sum with no value, or equal to 0, is null."""
    return of_brands(f, brands).filter(in_period(p)).groupBy("marketplace_id").agg(
        sum_or_null("gmv").cast("decimal(28,2)").alias("gmv"),
        sum_or_null("orders").cast("long").alias("orders"),
        sum_or_null("units_sold").cast("long").alias("units_sold"),
        sum_or_null("unique_buyers").cast("long").alias("unique_buyers"),
        sum_or_null("canceled_orders").cast("long").alias("canceled_orders"),
        sum_or_null("ad_spend").cast("decimal(28,2)").alias("ad_spend"),
        sum_or_null("ad_revenue").cast("decimal(28,2)").alias("ad_revenue"))


def overview(f: DataFrame, p: Period = MARCH_2026,
             channels: tuple[int, ...] = (1, 2, 3), brands: Brands = None) -> DataFrame:
    """One row: totals of the chosen channels with change against the comparison period."""
    c = p.comparison()
    cur, prev = in_period(p), in_period(c)
    rows = of_brands(f, brands).filter(F.col("marketplace_id").isin(*channels) & (cur | prev))

    def s(cond: Column, name: str) -> Column:
        return F.sum(_when(cond, name))

    agg = rows.agg(
        s(cur, "gmv").alias("g"), s(cur, "orders").alias("o"), s(cur, "canceled_orders").alias("k"),
        s(cur, "unique_buyers").alias("b"), s(cur, "ad_spend").alias("sp"),
        s(cur, "ad_revenue").alias("rv"), s(prev, "gmv").alias("gp"), s(prev, "orders").alias("op"))
    gmv = F.nullif(F.col("g"), F.lit(0))
    orders = F.nullif(F.col("o"), F.lit(0))
    gmv_prev = F.nullif(F.col("gp"), F.lit(0))
    orders_prev = F.nullif(F.col("op"), F.lit(0))
    return agg.select(
        gmv.cast("decimal(28,2)").alias("gmv"), orders.cast("long").alias("orders"),
        ratio(gmv, orders).alias("avg_ticket"), ratio("rv", "sp").alias("roas"),
        pct("k", F.col("o") + F.col("k")).alias("cancel_rate_pct"),
        F.nullif(F.col("b"), F.lit(0)).cast("long").alias("unique_buyers"),
        gmv_prev.cast("decimal(28,2)").alias("gmv_prev"), change_pct(gmv, gmv_prev).alias(
            "gmv_change_pct"),
        orders_prev.cast("long").alias("orders_prev"),
        change_pct(orders, orders_prev).alias("orders_change_pct"))


def brand_table(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Per brand: GMV per channel, total, previous total, change, fee share and ROAS."""
    c = p.comparison()
    cur, prev = in_period(p), in_period(c)
    mp = F.col("marketplace_id")
    g = of_brands(f, brands).filter(cur | prev).groupBy("brand").agg(
        *[F.sum(F.when(cur & (mp == m), F.col("gmv"))).alias(f"gmv_ch{m}") for m in (1, 2, 3)],
        F.sum(_when(prev, "gmv")).alias("_prev"),
        F.sum(F.when(cur, F.abs(F.col("total_fees")))).alias("_fees"),
        F.sum(_when(cur, "ad_revenue")).alias("_rv"), F.sum(_when(cur, "ad_spend")).alias("_sp"))
    total = F.nullif(sum(F.coalesce(F.col(f"gmv_ch{m}"), F.lit(0)) for m in (1, 2, 3)), F.lit(0))
    prev_total = F.nullif(F.coalesce(F.col("_prev"), F.lit(0)), F.lit(0))
    out = g.select(
        "brand", *[F.col(f"gmv_ch{m}").cast("decimal(28,2)") for m in (1, 2, 3)],
        total.cast("decimal(28,2)").alias("gmv_total"),
        prev_total.cast("decimal(28,2)").alias("gmv_prev"),
        change_pct(total, prev_total).alias("change_pct"),
        pct("_fees", total).alias("fee_pct"), ratio("_rv", "_sp").alias("roas"))
    return out.filter(F.col("gmv_total").isNotNull() | F.col("gmv_prev").isNotNull())


def monthly_brand_gmv(f: DataFrame, last_month: dt.date = dt.date(2026, 6, 1),
                      months: int = 6, brands: Brands = None) -> DataFrame:
    """GMV per (month, brand) for the ``months`` calendar months ending at ``last_month``."""
    first = F.add_months(F.lit(last_month), -(months - 1))
    m = F.trunc("date", "month")
    return (of_brands(f, brands).filter((m >= first) & (m <= F.lit(last_month)))
            .groupBy(m.alias("month"), "brand")
            .agg(F.sum("gmv").cast("decimal(28,2)").alias("gmv")))


def gmv_trend(f: DataFrame, p: Period = Period.of("2026-04-01", "2026-06-30"),
              granularity: str = "auto", brands: Brands = None) -> DataFrame:
    """GMV and orders per bucket (day / ISO week from Monday / month) for the period and its
    comparison period."""
    gran = resolve_granularity(p, granularity)
    c = p.comparison()
    series = F.when(in_period(p), F.lit("current")).when(in_period(c), F.lit("comparison"))
    bucket = F.to_date(F.date_trunc(gran, F.col("date").cast("timestamp")))
    return (of_brands(f, brands).withColumn("series", series).filter(F.col("series").isNotNull())
            .groupBy("series", bucket.alias("bucket"))
            .agg(F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
                 F.sum("orders").cast("long").alias("orders"))
            .select("series", "bucket", F.lit(gran).alias("granularity"), "gmv", "orders"))


def channel_trend(f: DataFrame, p: Period = Period.of("2026-04-01", "2026-06-30"),
                  granularity: str = "auto", channels: tuple[int, ...] = (1, 2, 3),
                  brands: Brands = None) -> DataFrame:
    """GMV trend with one series per channel. The buckets of the comparison period stand beside
    those of the period in date order. A missing value stays null, and so does its total."""
    gran, c = resolve_granularity(p, granularity), p.comparison()
    rows = of_brands(f, brands).filter((in_period(p) | in_period(c))
                                       & F.col("marketplace_id").isin(*channels))
    sums = rows.groupBy(
        in_period(p).alias("current"),
        F.to_date(F.date_trunc(gran, F.col("date").cast("timestamp"))).alias("bucket")).agg(
        *[F.sum(_when(F.col("marketplace_id") == m, "gmv")).cast("decimal(28,2)").alias(f"ch{m}")
          for m in (1, 2, 3)])
    total = sum((F.col(f"ch{m}") for m in channels), F.lit(0)).cast("decimal(28,2)")
    order = F.row_number().over(Window.partitionBy("current").orderBy("bucket"))
    series = sums.withColumn("total", total).withColumn("_n", order)
    names = ("ch1", "ch2", "ch3", "total")
    now = series.filter("current").select("_n", "bucket",
                                          *[F.col(x).alias(f"gmv_{x}") for x in names])
    earlier = series.filter("not current").select(
        "_n", F.col("bucket").alias("prev_bucket"), *[F.col(x).alias(f"prev_{x}") for x in names])
    return now.join(earlier, "_n", "left").drop("_n")


def brand_window_summary(f: DataFrame, run_date: dt.date = dt.date(2026, 7, 1),
                         brands: Brands = None,
                         channels: tuple[int, ...] = (1, 2, 3),
                         windows: tuple[int, ...] = (7, 14, 30)) -> DataFrame:
    """Sales per brand over the last closed days before ``run_date``, one row per window length,
    against as many days just before. Ad spend leaves out channel 1, which reports none of its own."""
    first = run_date - dt.timedelta(days=2 * max(windows))
    last = run_date - dt.timedelta(days=1)
    rows = of_brands(f, brands).filter(F.col("date").between(F.lit(first), F.lit(last))
                                       & F.col("marketplace_id").isin(*channels))
    ago = F.date_diff(F.lit(run_date), F.col("date"))
    inside = ago <= F.col("days")
    g = (rows.withColumn("days", F.explode(F.array(*[F.lit(d) for d in windows])))
         .filter(ago <= 2 * F.col("days")).groupBy("brand", "days")
         .agg(F.sum(_when(inside, "gmv")).cast("decimal(28,2)").alias("gmv"),
              F.sum(_when(inside, "orders")).alias("orders"),
              F.sum(_when(inside & (F.col("marketplace_id") != 1), "ad_spend"))
              .cast("decimal(28,2)").alias("ad_spend"),
              F.sum(_when(~inside, "gmv")).cast("decimal(28,2)").alias("gmv_prev")))
    return g.select("brand", "days", "gmv", "orders", "ad_spend",
                    ratio("gmv", "orders").alias("avg_ticket"), "gmv_prev",
                    change_pct("gmv", "gmv_prev").alias("change_pct"))


def brand_daily_rows(f: DataFrame, brand: str = "aurel", p: Period = MARCH_2026) -> DataFrame:
    """Daily rows of one brand with channels in columns."""
    mp = F.col("marketplace_id")
    g = f.filter((F.col("brand") == brand) & in_period(p)).groupBy("date").agg(
        *[F.max(F.when(mp == m, F.col("gmv"))).alias(f"gmv_ch{m}") for m in (1, 2, 3)],
        *[F.max(F.when(mp == m, F.col("orders"))).alias(f"orders_ch{m}") for m in (1, 2, 3)])
    parts = [F.col(f"gmv_ch{m}") for m in (1, 2, 3)]
    total = F.when(F.greatest(*[x.isNotNull() for x in parts]),
                   sum(F.coalesce(x, F.lit(0)) for x in parts))
    return g.select("date", *[F.col(f"gmv_ch{m}").cast("decimal(18,2)") for m in (1, 2, 3)],
                    *[F.col(f"orders_ch{m}").cast("long") for m in (1, 2, 3)],
                    total.cast("decimal(28,2)").alias("gmv_total"))


def channel_view(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Per channel and brand (plus a TOTAL row per channel): content mix, funnel and buyers."""
    rows = of_brands(f, brands).filter(in_period(p))
    aggs = [F.sum("gmv").alias("gmv"), F.sum("visitors").alias("visitors"),
            F.sum("unique_buyers").alias("unique_buyers"),
            F.sum("gmv_video").alias("_v"), F.sum("gmv_live").alias("_l"),
            F.sum("gmv_card").alias("_c")]
    per_brand = rows.groupBy("marketplace_id", "brand").agg(*aggs).withColumn(
        "conversion_pct", pct("unique_buyers", "visitors"))
    mean_conv = per_brand.groupBy("marketplace_id").agg(F.avg("conversion_pct").alias("_mean"))
    totals = (rows.groupBy("marketplace_id").agg(*aggs)
              .join(mean_conv, "marketplace_id", "left")
              .withColumn("conversion_pct",
                          F.when(F.col("marketplace_id") == 1, F.col("_mean"))
                          .otherwise(pct("unique_buyers", "visitors")))
              .drop("_mean").withColumn("brand", F.lit(TOTAL)))
    u = per_brand.unionByName(totals)
    base = F.coalesce(F.col("_v"), F.lit(0)) + F.coalesce(F.col("_l"), F.lit(0)) + F.coalesce(
        F.col("_c"), F.lit(0))
    ch1 = F.col("marketplace_id") == 1

    def share(part: str) -> Column:
        return F.when(ch1, pct(F.coalesce(F.col(part), F.lit(0)), base))

    return u.select(
        "marketplace_id", "brand", F.col("gmv").cast("decimal(28,2)"),
        F.col("visitors").cast("long"), F.col("unique_buyers").cast("long"), "conversion_pct",
        share("_v").alias("video_share"), share("_l").alias("live_share"),
        share("_c").alias("card_share"),
        F.when(ch1, F.col("gmv") - base).cast("decimal(28,2)").alias("content_gap"))


def kpi_drilldown(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """GMV by channel and brand with each cell's share of the total, orders, ticket and ROAS."""
    cells = f.filter(in_period(p)).groupBy("marketplace_id", "brand").agg(
        F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"),
        F.sum("ad_revenue").alias("_rv"), F.sum("ad_spend").alias("_sp"))
    total = F.sum("gmv").over(Window.partitionBy(F.lit(1)))
    return of_brands(cells.select(
        "marketplace_id", "brand", F.col("gmv").cast("decimal(28,2)"), F.col("orders").cast("long"),
        pct("gmv", total).alias("share_pct"), ratio("gmv", "orders").alias("avg_ticket"),
        ratio("_rv", "_sp").alias("roas")), brands)


def orders_view(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Orders of channels 1–2 in three groupings in one pass (grouping sets)."""
    rows = of_brands(f, brands).filter(in_period(p) & F.col("marketplace_id").isin(1, 2))
    g = rows.groupingSets(
        [["marketplace_id"], ["date", "marketplace_id"], ["brand", "marketplace_id"]],
        "marketplace_id", "date", "brand").agg(
        F.sum("orders").alias("orders"), F.sum("canceled_orders").alias("canceled_orders"),
        F.sum("gmv").alias("gmv"), F.grouping("date").alias("_gd"), F.grouping("brand").alias("_gb"))
    grouping = (F.when((F.col("_gd") == 1) & (F.col("_gb") == 1), F.lit("channel"))
                .when(F.col("_gd") == 0, F.lit("day")).otherwise(F.lit("brand")))
    rate = pct("canceled_orders", F.col("orders") + F.col("canceled_orders"))
    rate = F.when((F.col("marketplace_id") == 1) & (F.coalesce(F.col("canceled_orders"),
                                                               F.lit(0)) == 0), F.lit(None)
                  ).otherwise(rate)
    return g.select(grouping.alias("grouping"), "marketplace_id", "date", "brand",
                    F.col("orders").cast("long"), F.col("canceled_orders").cast("long"),
                    F.col("gmv").cast("decimal(28,2)"), ratio("gmv", "orders").alias("avg_ticket"),
                    rate.cast("double").alias("cancel_rate_pct"))


def trend_reconciliation(f: DataFrame, p: Period = Period.of("2026-04-01", "2026-06-30"),
                         brands: Brands = None) -> DataFrame:
    """Does the trend series add up to the overview total? GMV within tolerance, orders exactly."""
    s = gmv_trend(f, p, brands=brands).filter(F.col("series") == "current").agg(
        F.sum("gmv").alias("series_gmv"), F.sum("orders").alias("series_orders"),
        F.count(F.lit(1)).alias("buckets"), F.lit(1).alias("_k"))
    o = overview(f, p, brands=brands).select(F.col("gmv").alias("overview_gmv"),
                              F.col("orders").alias("overview_orders"), F.lit(1).alias("_k"))
    j = s.join(o, "_k")
    tol = F.greatest(F.lit(0.05), F.col("buckets") * F.lit(0.01))
    return j.select(
        F.col("series_gmv").cast("decimal(28,2)"), F.col("overview_gmv").cast("decimal(28,2)"),
        F.col("series_orders").cast("long"), F.col("overview_orders").cast("long"),
        F.col("buckets").cast("long"),
        (F.abs(F.coalesce(F.col("series_gmv"), F.lit(0)) - F.coalesce(F.col("overview_gmv"),
                                                                     F.lit(0))) <= tol)
        .alias("gmv_ok"),
        F.coalesce(F.col("series_orders"), F.lit(0)).eqNullSafe(
            F.coalesce(F.col("overview_orders"), F.lit(0))).alias("orders_ok"))


# ----------------------------------------------------------------------------- brand matrix


def brand_velocity_7d(f: DataFrame, end: dt.date = dt.date(2026, 6, 30),
                      brands: Brands = None) -> DataFrame:
    cur = Period(end - dt.timedelta(days=6), end)
    prev = Period(end - dt.timedelta(days=13), end - dt.timedelta(days=7))
    g = of_brands(f, brands).filter(in_period(cur) | in_period(prev)).groupBy("brand").agg(
        F.sum(_when(in_period(cur), "gmv")).alias("gmv_7d"),
        F.sum(_when(in_period(cur), "orders")).alias("orders_7d"),
        F.sum(_when(in_period(prev), "gmv")).alias("_prev"))
    return g.select("brand", F.col("gmv_7d").cast("decimal(28,2)"),
                    F.col("orders_7d").cast("long"),
                    (F.col("gmv_7d").cast("double") / 7.0).alias("gmv_per_day"),
                    change_pct("gmv_7d", "_prev").alias("change_pct"))


def brand_matrix(f: DataFrame, p: Period = MARCH_2026, prev: Period = FEBRUARY_2026,
                 brands: Brands = None) -> DataFrame:
    """Share of each brand in its channel, change against the previous period, intensity."""
    cur_c, prev_c = in_period(p), in_period(prev)
    cells = f.filter(cur_c | prev_c).groupBy("brand", "marketplace_id").agg(
        F.coalesce(F.sum(_when(cur_c, "gmv")), F.lit(0)).alias("gmv"),
        F.coalesce(F.sum(_when(prev_c, "gmv")), F.lit(0)).alias("gmv_prev"),
        F.count("gmv").alias("_n"))
    cells = cells.filter(F.col("_n") > 0)
    w = Window.partitionBy("marketplace_id")
    return of_brands(cells.select(
        "brand", "marketplace_id", F.col("gmv").cast("decimal(28,2)"),
        F.col("gmv_prev").cast("decimal(28,2)"),
        pct("gmv", F.sum("gmv").over(w)).alias("share_pct"),
        change_pct("gmv", "gmv_prev").alias("change_pct"),
        ratio("gmv", F.max("gmv").over(w)).alias("intensity")), brands)


def brand_movements(f: DataFrame, floor: float = 1000.0, k: int = 5, brands: Brands = None) -> DataFrame:
    cells = brand_matrix(f, brands=brands)
    excluded = cells.agg(count_if(F.col("gmv_prev") < floor).alias("excluded"),
                         F.lit(1).alias("_k"))
    eligible = cells.filter(F.col("gmv_prev") >= floor).withColumn(
        "delta", (F.col("gmv") - F.col("gmv_prev")).cast("decimal(28,2)"))
    eligible = eligible.withColumn(
        "direction", F.when(F.col("delta") > 0, F.lit("gain"))
        .when(F.col("delta") < 0, F.lit("drop"))).filter(F.col("direction").isNotNull())
    ranked = top_k(eligible, ["direction"],
                   [F.abs(F.col("delta")).desc(), F.col("brand").asc(),
                    F.col("marketplace_id").asc()], k)
    return (ranked.withColumn("_k", F.lit(1)).join(excluded, "_k")
            .select("direction", "rank", "brand", "marketplace_id", "delta", "change_pct",
                    F.col("excluded").cast("long")))


def brand_concentration(f: DataFrame, brands: Brands = None) -> DataFrame:
    cells = brand_matrix(f, brands=brands)
    pos = cells.filter(F.col("gmv") > 0)
    ranked = pos.withColumn("_r", F.row_number().over(
        Window.partitionBy("marketplace_id").orderBy(F.col("gmv").desc(), F.col("brand"))))
    g = ranked.groupBy("marketplace_id").agg(
        F.count(F.lit(1)).alias("positive_brands"), F.sum("gmv").alias("_t"),
        F.max("gmv").alias("_top1"), F.sum(F.when(F.col("_r") <= 3, F.col("gmv"))).alias("_top3"))
    channels = cells.select("marketplace_id").distinct()
    j = channels.join(g, "marketplace_id", "left")
    n = F.coalesce(F.col("positive_brands"), F.lit(0))
    return j.select("marketplace_id", n.cast("long").alias("positive_brands"),
                    F.when(n >= 1, pct("_top1", "_t")).alias("top1_share_pct"),
                    F.when(n >= 3, pct("_top3", "_t")).alias("top3_share_pct"))


def growth_changes(f: DataFrame, min_prev: float = 10_000.0, k: int = 3,
                   high_drop: float = -30.0, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """The brands that grew and fell most in ``p`` against the period before."""
    b = brand_table(f, p, brands).filter(
        (F.col("gmv_prev") >= min_prev) & F.col("change_pct").isNotNull())
    growth = top_k(b.filter(F.col("change_pct") > 0).withColumn("direction", F.lit("growth")),
                   ["direction"], [F.col("change_pct").desc(), F.col("brand")], k)
    fall = top_k(b.filter(F.col("change_pct") < 0).withColumn("direction", F.lit("fall")),
                 ["direction"], [F.col("change_pct").asc(), F.col("brand")], k)
    u = growth.unionByName(fall)
    sev = F.when((F.col("direction") == "fall") & (F.col("change_pct") <= high_drop),
                 F.lit("high")).otherwise(F.lit("normal"))
    return u.select("direction", "rank", "brand", "change_pct", "gmv_total", sev.alias("severity"))


# ----------------------------------------------------------------------------- channel costs


def _median_and_p75(rows: DataFrame, metrics: list[str]) -> DataFrame:
    """Per channel and metric: median (mean of the two middles) and nearest-rank p75 over non-null
    brand values; null with fewer than two values. Long form: marketplace_id, metric, median, p75."""
    long = rows.select("marketplace_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics]))
        .alias("x")).select("marketplace_id", "x.metric", "x.v").filter(F.col("v").isNotNull())
    med = long.groupBy("marketplace_id", "metric").agg(
        F.count(F.lit(1)).alias("n"), F.median("v").alias("median"))
    p75 = nearest_rank(long, ["marketplace_id", "metric"], "v", 0.75, out="p75")
    j = med.join(p75, ["marketplace_id", "metric"], "left")
    return j.select("marketplace_id", "metric",
                    F.when(F.col("n") >= 2, F.col("median")).alias("median"),
                    F.when(F.col("n") >= 2, F.col("p75")).alias("p75"))


COST_METRICS = ["gmv", "ads_gmv_pct", "roas", "cost_pct", "shipping_pct"]


def channel_cost_brand_rows(f: DataFrame, p: Period = MARCH_2026) -> DataFrame:
    mp = F.col("marketplace_id")
    g = f.filter(in_period(p)).groupBy("brand", "marketplace_id").agg(
        F.sum("gmv").alias("gmv"), F.sum("ad_spend").alias("ad_spend"),
        F.sum("ad_revenue").alias("ad_revenue"), F.sum("total_fees").alias("fees"),
        F.sum("seller_shipping_cost").alias("shipping"))
    ads_ok = mp.isin(*ADS_APPLICABLE) & F.col("ad_spend").isNotNull()
    cost_ok = mp.isin(*COST_APPLICABLE) & F.col("fees").isNotNull()
    ship_ok = mp.isin(*SHIPPING_APPLICABLE) & F.col("shipping").isNotNull()
    return g.select(
        "brand", "marketplace_id", F.col("gmv").cast("decimal(28,2)"),
        ads_ok.alias("ads_available"), cost_ok.alias("cost_available"),
        ship_ok.alias("shipping_available"),
        F.when(ads_ok, pct("ad_spend", "gmv")).alias("ads_gmv_pct"),
        F.when(ads_ok, ratio("ad_revenue", "ad_spend")).alias("roas"),
        F.when(cost_ok, pct(F.abs(F.col("fees")), "gmv")).alias("cost_pct"),
        F.when(ship_ok, pct("shipping", "gmv")).alias("shipping_pct"),
        mp.isin(*ADS_APPLICABLE).alias("_ads_applicable"), F.col("ad_spend").alias("_ad_spend"))


def channel_cost_rows(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Brand × channel cost rows plus MEDIAN and P75 reference rows per channel."""
    rows = channel_cost_brand_rows(f, p)
    refs = _median_and_p75(rows, COST_METRICS)
    out_cols = ["brand", "marketplace_id", "gmv", "ads_available", "cost_available",
                "shipping_available", "ads_gmv_pct", "roas", "cost_pct", "shipping_pct"]
    ref_rows = []
    for label, col_name in (("MEDIAN", "median"), ("P75", "p75")):
        wide = refs.groupBy("marketplace_id").pivot("metric", COST_METRICS).agg(F.first(col_name))
        ref_rows.append(wide.select(
            F.lit(label).alias("brand"), "marketplace_id", F.col("gmv").cast("decimal(28,2)"),
            *[F.lit(None).cast("boolean").alias(c) for c in
              ("ads_available", "cost_available", "shipping_available")],
            *[F.col(m).cast("double").alias(m) for m in COST_METRICS[1:]]))
    out = of_brands(rows, brands).select(*out_cols)
    for r in ref_rows:
        out = out.unionByName(r)
    return out


def _with_refs(f: DataFrame, p: Period) -> DataFrame:
    rows = channel_cost_brand_rows(f, p)
    refs = _median_and_p75(rows, COST_METRICS)
    wide = refs.groupBy("marketplace_id").pivot("metric", COST_METRICS).agg(
        F.first("median").alias("med"), F.first("p75").alias("p75"))
    return rows.join(wide, "marketplace_id", "left")


def channel_signals(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Signals per brand and channel against the channel medians and 75th percentiles."""
    r = _with_refs(f, p)

    def ge(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) >= F.col(b), F.lit(False))

    def gt(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) > F.col(b), F.lit(False))

    def lt(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) < F.col(b), F.lit(False))

    ads = F.col("ads_available")
    gmv = F.col("gmv").cast("double")
    strong = ads & ge("roas", "roas_med")
    underused = (ads & F.coalesce(gmv >= F.col("gmv_med"), F.lit(False))
                 & (F.col("ads_gmv_pct").isNull() | lt("ads_gmv_pct", "ads_gmv_pct_med"))
                 & (F.col("roas").isNull() | ge("roas", "roas_med")
                    | F.coalesce(F.col("_ad_spend") == 0, F.lit(False))))
    no_data = F.col("_ads_applicable") & ~ads
    high_cost = (F.coalesce(F.col("cost_pct") > 0, F.lit(False)) & gt("cost_pct", "cost_pct_med")
                 & ge("cost_pct", "cost_pct_p75"))
    high_ship = (F.coalesce(F.col("shipping_pct") > 0, F.lit(False))
                 & gt("shipping_pct", "shipping_pct_med") & ge("shipping_pct", "shipping_pct_p75"))
    signals = F.array_compact(F.array(
        F.when(strong, F.lit("strong_roas")), F.when(underused, F.lit("underused_ads")),
        F.when(no_data, F.lit("no_data")), F.when(high_cost, F.lit("high_cost")),
        F.when(high_ship, F.lit("high_shipping"))))
    return of_brands(r, brands).select("brand", "marketplace_id", F.explode(signals).alias("signal"))


def cancel_risks(f: DataFrame, p: Period = MARCH_2026, factor: float = 1.5,
                 brands: Brands = None) -> DataFrame:
    """Brands whose cancel rate is at least ``factor`` times their channel median."""
    g = f.filter(in_period(p)).groupBy("brand", "marketplace_id").agg(
        F.sum("orders").alias("o"), F.sum("canceled_orders").alias("k"))
    rates = g.select("brand", "marketplace_id",
                     pct("k", F.col("o") + F.col("k")).alias("rate"))
    med = (rates.filter(F.col("rate").isNotNull()).groupBy("marketplace_id")
           .agg(F.count(F.lit(1)).alias("n"), F.median("rate").alias("median"))
           .filter((F.col("n") >= 2) & (F.col("median") > 0)))
    j = rates.join(med, "marketplace_id")
    return (of_brands(j, brands).filter(F.col("rate") >= F.lit(factor) * F.col("median"))
            .select("brand", "marketplace_id", "rate", "median",
                    (F.col("rate") / F.col("median")).alias("ratio")))


def health_status(f: DataFrame, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """One executive status from GMV change and the count of commercial risks."""
    change = overview(f, p, brands=brands).select("gmv_change_pct", F.lit(1).alias("_k"))
    risks = (cancel_risks(f, p, brands=brands).select(F.lit(1).alias("_r"))
             .unionByName(channel_signals(f, p, brands).filter(F.col("signal") == "high_cost")
                          .select(F.lit(1).alias("_r")))
             .agg(F.count(F.lit(1)).alias("risks"), F.lit(1).alias("_k")))
    j = change.join(risks, "_k")
    c = F.col("gmv_change_pct")
    status = (F.when(F.coalesce(c <= -20, F.lit(False)), F.lit("critical"))
              .when(F.coalesce(c <= -10, F.lit(False)) | (F.col("risks") > 0), F.lit("attention"))
              .otherwise(F.lit("healthy")))
    return j.select("gmv_change_pct", F.col("risks").cast("long"), status.alias("status"))


# ----------------------------------------------------------------------------- source-level views


def finance_view(t: Tables, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Finance per channel and brand (plus TOTAL) from the latest daily loads of channels 1–2."""
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1, 2), columns=(
        "total_settlement", "total_fees", "ad_spend", "ad_revenue", "ad_clicks", "ad_impressions",
        "shipping_cost"))
    aggs = [F.sum("gmv").alias("gmv"), F.sum("total_settlement").alias("settlement"),
            F.sum("total_fees").alias("fees"), F.sum("ad_spend").alias("sp"),
            F.sum("ad_revenue").alias("rv"), F.sum("ad_clicks").alias("clk"),
            F.sum("ad_impressions").alias("imp"), F.sum("shipping_cost").alias("ship"),
            F.grouping("brand").alias("_total")]
    # Brand rows and each channel's TOTAL row in one pass over the loads.
    g = of_brands(b, brands).groupingSets([["marketplace_id", "brand"], ["marketplace_id"]],
                                          "marketplace_id", "brand").agg(*aggs)
    u = g.withColumn("brand", F.when(F.col("_total") == 1, F.lit(TOTAL)).otherwise(F.col("brand")))
    fees = F.abs(F.col("fees"))
    cost = (F.coalesce(fees, F.lit(0)) + F.coalesce(F.col("sp"), F.lit(0))
            + F.coalesce(F.col("ship"), F.lit(0)))
    return u.select(
        "marketplace_id", "brand", F.col("gmv").cast("decimal(28,2)"),
        F.col("settlement").cast("decimal(28,2)"), pct(fees, "gmv").alias("fee_pct"),
        pct("sp", "rv").alias("acos_pct"), ratio("sp", "clk").alias("cpc"),
        pct("clk", "imp").alias("ctr_pct"), pct("ship", "gmv").alias("shipping_pct"),
        pct(cost, "gmv").alias("total_cost_pct"))


def quality_view(t: Tables, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Operational quality per channel with order-weighted means and GMV change."""
    c = p.comparison()
    b = FD.latest_daily_loads(t, c.start, p.end, marketplaces=(1, 2), columns=(
        "avg_delivery_hours", "problem_rate", "canceled_orders", "returned_orders",
        "delivered_orders"))
    cur, prev = in_period(p, "ref_date"), in_period(c, "ref_date")

    def clean(x: str) -> Column:
        return F.when(~F.isnan(F.col(x)), F.col(x))

    both = F.col("orders").isNotNull() & F.col("delivered_orders").isNotNull()
    g = of_brands(b, brands).groupBy("marketplace_id").agg(
        F.sum(F.when(cur, clean("avg_delivery_hours") * F.col("orders"))).alias("_adh"),
        F.sum(F.when(cur, clean("problem_rate") * F.col("orders"))).alias("_pr"),
        F.sum(_when(cur, "orders")).alias("o"), F.sum(_when(cur, "canceled_orders")).alias("k"),
        F.sum(_when(cur, "returned_orders")).alias("r"),
        F.sum(F.when(cur & both, F.col("orders") - F.col("delivered_orders"))).alias("_nd"),
        F.sum(F.when(cur & both, F.col("orders"))).alias("_nd_o"),
        F.sum(_when(cur, "gmv")).alias("g"), F.sum(_when(prev, "gmv")).alias("gp"))
    return g.filter(F.col("o").isNotNull() | F.col("g").isNotNull() | F.col("gp").isNotNull()).select(
        "marketplace_id",
        ratio(F.coalesce(F.col("_adh"), F.lit(0.0)), "o").alias("avg_delivery_hours"),
        ratio(F.coalesce(F.col("_pr"), F.lit(0.0)), "o").alias("problem_rate"),
        pct("k", F.col("o") + F.col("k")).alias("cancel_rate_pct"),
        pct("r", "o").alias("return_rate_pct"), pct("_nd", "_nd_o").alias("not_delivered_pct"),
        change_pct("g", "gp").alias("gmv_change_pct"))


def content_mix(t: Tables, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Channel-1 content mix per brand: shares, dominant origin, gap to commercial GMV."""
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1,),
                              columns=("gmv_video", "gmv_live", "gmv_card"))
    g = of_brands(b, brands).groupBy("brand").agg(
        F.coalesce(F.sum("gmv_video"), F.lit(0)).alias("v"),
        F.coalesce(F.sum("gmv_live"), F.lit(0)).alias("l"),
        F.coalesce(F.sum("gmv_card"), F.lit(0)).alias("c"), F.sum("gmv").alias("gmv"))
    base = F.col("v") + F.col("l") + F.col("c")
    dominant = (F.when(base == 0, F.lit(None))
                .when((F.col("v") >= F.col("l")) & (F.col("v") >= F.col("c")), F.lit("video"))
                .when(F.col("l") >= F.col("c"), F.lit("live")).otherwise(F.lit("card")))
    return g.select("brand", pct("v", base).alias("video_share"), pct("l", base).alias("live_share"),
                    pct("c", base).alias("card_share"), dominant.cast("string").alias("dominant"),
                    pct(F.col("gmv") - base, "gmv").alias("divergence_pct"))


def brand_shares(t: Tables, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1, 2),
                              columns=("new_buyers", "buyers", "ad_spend"))
    both = F.col("new_buyers").isNotNull() & F.col("buyers").isNotNull()
    g = b.groupBy("marketplace_id", "brand").agg(
        F.sum("gmv").alias("gmv"), F.sum(F.when(both, F.col("new_buyers"))).alias("nb"),
        F.sum(F.when(both, F.col("buyers"))).alias("bb"), F.sum("ad_spend").alias("sp"))
    w = Window.partitionBy("marketplace_id")
    return of_brands(g.select(
        "marketplace_id", "brand", F.col("gmv").cast("decimal(28,2)"),
        pct("gmv", F.sum("gmv").over(w)).alias("share_pct"), pct("nb", "bb").alias("new_buyer_pct"),
        pct("sp", "gmv").alias("ads_pct")), brands)


def ads_alerts(t: Tables, end: dt.date = dt.date(2026, 6, 30), days: int = 7,
               min_spend: float = 500.0, min_roas: float = 3.0, brands: Brands = None) -> DataFrame:
    """Ads alerts over the last closed days: spend without sales, low ROAS on real spend."""
    b = FD.latest_daily_loads(t, end - dt.timedelta(days=days - 1), end,
                              columns=("ad_spend", "ad_revenue"))
    g = of_brands(b, brands).groupBy("brand", "marketplace_id").agg(
        F.sum("ad_spend").alias("spend"), F.sum("ad_revenue").alias("revenue"),
        F.sum("gmv").alias("gmv"))
    roas = ratio("revenue", "spend")
    no_sales = (F.col("spend") > 0) & (F.col("revenue").isNull() | (F.col("revenue") == 0))
    low = (F.col("spend") > min_spend) & (roas < min_roas)
    alerts = F.array_compact(F.array(F.when(no_sales, F.lit("spend_no_sales")),
                                     F.when(low, F.lit("low_roas"))))
    return g.select("brand", "marketplace_id", F.explode(alerts).alias("alert"),
                    F.col("spend").cast("decimal(28,2)"), F.col("revenue").cast("decimal(28,2)"),
                    roas.alias("roas"))


# DuckDB statement of the finance view (same tables as views); a test compares it with finance_view.
FINANCE_VIEW_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-03-01' and date '2026-03-31' and marketplace_id in (1, 2)
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), g as (
  select marketplace_id, brand, sum(gmv) as gmv, sum(total_settlement) as settlement,
         sum(total_fees) as fees, sum(ad_spend) as sp, sum(ad_revenue) as rv,
         sum(ad_clicks) as clk, sum(ad_impressions) as imp, sum(shipping_cost) as ship
  from b group by all
  union all
  select marketplace_id, 'TOTAL', sum(gmv), sum(total_settlement), sum(total_fees), sum(ad_spend),
         sum(ad_revenue), sum(ad_clicks), sum(ad_impressions), sum(shipping_cost)
  from b group by marketplace_id
)
select marketplace_id, brand, gmv, settlement,
  case when gmv <> 0 then 100.0 * abs(fees) / gmv end as fee_pct,
  case when rv <> 0 then 100.0 * sp / rv end as acos_pct,
  case when clk <> 0 then sp / clk end as cpc,
  case when imp <> 0 then 100.0 * clk / imp end as ctr_pct,
  case when gmv <> 0 then 100.0 * ship / gmv end as shipping_pct,
  case when gmv <> 0 then 100.0 * (coalesce(abs(fees), 0) + coalesce(sp, 0) + coalesce(ship, 0))
       / gmv end as total_cost_pct
from g
"""

# DuckDB statement of the channel-1 content mix; a test compares it with content_mix.
CONTENT_MIX_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-03-01' and date '2026-03-31' and marketplace_id = 1
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), g as (
  select brand, coalesce(sum(gmv_video), 0) as v, coalesce(sum(gmv_live), 0) as l,
         coalesce(sum(gmv_card), 0) as c, sum(gmv) as gmv
  from b group by brand
)
select brand,
  case when v + l + c <> 0 then 100.0 * v / (v + l + c) end as video_share,
  case when v + l + c <> 0 then 100.0 * l / (v + l + c) end as live_share,
  case when v + l + c <> 0 then 100.0 * c / (v + l + c) end as card_share,
  case when v + l + c = 0 then null when v >= l and v >= c then 'video'
       when l >= c then 'live' else 'card' end as dominant,
  case when gmv <> 0 then 100.0 * (gmv - (v + l + c)) / gmv end as divergence_pct
from g
"""


def gmv_per_mille(t: Tables, p: Period = MARCH_2026, brands: Brands = None) -> DataFrame:
    """Channel-1 GMV per thousand page views and fee share of GMV per brand, from the latest daily
    loads (ratios of sums)."""
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1,),
                              columns=("page_views", "total_fees"))
    g = of_brands(b, brands).groupBy("brand").agg(
        F.sum("gmv").alias("gmv"), F.sum("page_views").alias("views"),
        F.sum("total_fees").alias("fees"))
    return g.select("brand", F.col("gmv").cast("decimal(28,2)"), F.col("views").cast("long"),
                    (ratio("gmv", "views") * F.lit(1000.0)).alias("gmv_per_mille"),
                    pct(F.abs(F.col("fees")), "gmv").alias("fee_pct"))


# DuckDB statements of KPI queries over the daily fact (the fact statement is placed as a view
# named daily_fact, brands from shops); tests compare them with the queries.
CHANNEL_KPIS_SQL = """
select marketplace_id,
  nullif(sum(gmv), 0) as gmv, nullif(sum(orders), 0) as orders,
  nullif(sum(units_sold), 0) as units_sold, nullif(sum(unique_buyers), 0) as unique_buyers,
  nullif(sum(canceled_orders), 0) as canceled_orders, nullif(sum(ad_spend), 0) as ad_spend,
  nullif(sum(ad_revenue), 0) as ad_revenue
from daily_fact where date between date '2026-03-01' and date '2026-03-31'
group by marketplace_id
"""

OVERVIEW_SQL = """
with a as (
  select
    sum(gmv) filter (where date between date '2026-03-01' and date '2026-03-31') as g,
    sum(orders) filter (where date between date '2026-03-01' and date '2026-03-31') as o,
    sum(canceled_orders) filter (where date between date '2026-03-01' and date '2026-03-31') as k,
    sum(unique_buyers) filter (where date between date '2026-03-01' and date '2026-03-31') as b,
    sum(ad_spend) filter (where date between date '2026-03-01' and date '2026-03-31') as sp,
    sum(ad_revenue) filter (where date between date '2026-03-01' and date '2026-03-31') as rv,
    sum(gmv) filter (where date between date '2026-02-01' and date '2026-02-28') as gp,
    sum(orders) filter (where date between date '2026-02-01' and date '2026-02-28') as op
  from daily_fact
)
select nullif(g, 0) as gmv, nullif(o, 0) as orders,
  case when nullif(o, 0) is not null then cast(g as double) / o end as avg_ticket,
  case when sp <> 0 then cast(rv as double) / cast(sp as double) end as roas,
  case when o + k <> 0 then 100.0 * k / (o + k) end as cancel_rate_pct,
  nullif(b, 0) as unique_buyers, nullif(gp, 0) as gmv_prev,
  case when gp <> 0 then 100.0 * (cast(nullif(g, 0) as double) - gp) / gp end as gmv_change_pct,
  nullif(op, 0) as orders_prev,
  case when op <> 0 then 100.0 * (cast(nullif(o, 0) as double) - op) / op end as orders_change_pct
from a
"""

BRAND_TABLE_SQL = """
with f as (select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)),
g as (
  select brand,
    sum(gmv) filter (where marketplace_id = 1 and date between '2026-03-01' and '2026-03-31') as c1,
    sum(gmv) filter (where marketplace_id = 2 and date between '2026-03-01' and '2026-03-31') as c2,
    sum(gmv) filter (where marketplace_id = 3 and date between '2026-03-01' and '2026-03-31') as c3,
    sum(gmv) filter (where date between '2026-02-01' and '2026-02-28') as prev,
    sum(abs(total_fees)) filter (where date between '2026-03-01' and '2026-03-31') as fees,
    sum(ad_revenue) filter (where date between '2026-03-01' and '2026-03-31') as rv,
    sum(ad_spend) filter (where date between '2026-03-01' and '2026-03-31') as sp
  from f where date between '2026-02-01' and '2026-03-31' group by brand
), h as (
  select *, nullif(coalesce(c1, 0) + coalesce(c2, 0) + coalesce(c3, 0), 0) as total,
         nullif(coalesce(prev, 0), 0) as p from g
)
select brand, c1 as gmv_ch1, c2 as gmv_ch2, c3 as gmv_ch3, total as gmv_total, p as gmv_prev,
  case when p <> 0 then 100.0 * (cast(total as double) - p) / p end as change_pct,
  case when total <> 0 then 100.0 * fees / total end as fee_pct,
  case when sp <> 0 then cast(rv as double) / cast(sp as double) end as roas
from h where total is not null or p is not null
"""

MONTHLY_BRAND_GMV_SQL = """
select cast(date_trunc('month', d.date) as date) as month, s.brand_key as brand, sum(d.gmv) as gmv
from daily_fact d join shops s using (loja_id)
where date_trunc('month', d.date) between date '2026-01-01' and date '2026-06-01'
group by all
"""

GMV_TREND_SQL = """
select case when date between date '2026-04-01' and date '2026-06-30' then 'current'
            else 'comparison' end as series,
  date as bucket, 'day' as granularity, sum(gmv) as gmv, sum(orders) as orders
from daily_fact
where date between date '2025-12-31' and date '2026-06-30'
group by all
"""

KPI_DRILLDOWN_SQL = """
with f as (select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)),
c as (
  select marketplace_id, brand, sum(gmv) as gmv, sum(orders) as orders,
         sum(ad_revenue) as rv, sum(ad_spend) as sp
  from f where date between date '2026-03-01' and date '2026-03-31' group by all
)
select marketplace_id, brand, gmv, orders,
  case when sum(gmv) over () <> 0 then 100.0 * cast(gmv as double) / sum(gmv) over () end
    as share_pct,
  case when orders <> 0 then cast(gmv as double) / orders end as avg_ticket,
  case when sp <> 0 then cast(rv as double) / cast(sp as double) end as roas
from c
"""

BRAND_MATRIX_SQL = """
with f as (select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)),
c as (
  select brand, marketplace_id,
    coalesce(sum(gmv) filter (where date between '2026-03-01' and '2026-03-31'), 0) as gmv,
    coalesce(sum(gmv) filter (where date between '2026-02-01' and '2026-02-28'), 0) as gmv_prev
  from f where date between '2026-02-01' and '2026-03-31'
  group by all having count(gmv) > 0
)
select brand, marketplace_id, gmv, gmv_prev,
  case when sum(gmv) over (partition by marketplace_id) <> 0
       then 100.0 * cast(gmv as double) / sum(gmv) over (partition by marketplace_id) end
    as share_pct,
  case when gmv_prev <> 0 then 100.0 * (cast(gmv as double) - gmv_prev) / gmv_prev end
    as change_pct,
  case when max(gmv) over (partition by marketplace_id) <> 0
       then cast(gmv as double) / max(gmv) over (partition by marketplace_id) end as intensity
from c
"""

ORDERS_VIEW_SQL = """
with f as (
  select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)
  where d.marketplace_id in (1, 2) and d.date between '2026-03-01' and '2026-03-31'
), g as (
  select 'channel' as grouping, marketplace_id, null::date as date, null::varchar as brand,
         sum(orders) as orders, sum(canceled_orders) as canceled_orders, sum(gmv) as gmv
  from f group by marketplace_id
  union all
  select 'day', marketplace_id, date, null, sum(orders), sum(canceled_orders), sum(gmv)
  from f group by marketplace_id, date
  union all
  select 'brand', marketplace_id, null, brand, sum(orders), sum(canceled_orders), sum(gmv)
  from f group by marketplace_id, brand
)
select grouping, marketplace_id, date, brand, orders, canceled_orders, gmv,
  case when orders <> 0 then cast(gmv as double) / orders end as avg_ticket,
  case when marketplace_id = 1 and coalesce(canceled_orders, 0) = 0 then null
       when orders + canceled_orders <> 0
       then 100.0 * canceled_orders / (orders + canceled_orders) end as cancel_rate_pct
from g
"""

BRAND_VELOCITY_7D_SQL = """
with f as (select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)),
g as (
  select brand,
    sum(gmv) filter (where date between '2026-06-24' and '2026-06-30') as gmv_7d,
    sum(orders) filter (where date between '2026-06-24' and '2026-06-30') as orders_7d,
    sum(gmv) filter (where date between '2026-06-17' and '2026-06-23') as prev
  from f where date between '2026-06-17' and '2026-06-30' group by brand
)
select brand, gmv_7d, orders_7d, cast(gmv_7d as double) / 7 as gmv_per_day,
  case when prev <> 0 then 100.0 * (cast(gmv_7d as double) - prev) / prev end as change_pct
from g
"""

CANCEL_RISKS_SQL = """
with f as (select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)),
r as (
  select brand, marketplace_id,
    case when sum(orders) + sum(canceled_orders) <> 0
         then 100.0 * sum(canceled_orders) / (sum(orders) + sum(canceled_orders)) end as rate
  from f where date between '2026-03-01' and '2026-03-31' group by all
), m as (
  select marketplace_id, count(*) as n, median(rate) as median from r
  where rate is not null group by marketplace_id
)
select r.brand, r.marketplace_id, r.rate, m.median, r.rate / m.median as ratio
from r join m using (marketplace_id)
where m.n >= 2 and m.median > 0 and r.rate >= 1.5 * m.median
"""

QUALITY_VIEW_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-02-01' and date '2026-03-31' and marketplace_id in (1, 2)
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), c as (select *, ref_date >= date '2026-03-01' as cur from b),
g as (
  select marketplace_id,
    sum(case when isnan(avg_delivery_hours) then null else avg_delivery_hours end * orders)
      filter (where cur) as adh,
    sum(case when isnan(problem_rate) then null else problem_rate end * orders)
      filter (where cur) as pr,
    sum(orders) filter (where cur) as o, sum(canceled_orders) filter (where cur) as k,
    sum(returned_orders) filter (where cur) as r,
    sum(orders - delivered_orders) filter (where cur and orders is not null
                                           and delivered_orders is not null) as nd,
    sum(orders) filter (where cur and orders is not null and delivered_orders is not null) as ndo,
    sum(gmv) filter (where cur) as g, sum(gmv) filter (where not cur) as gp
  from c group by marketplace_id
)
select marketplace_id,
  case when o <> 0 then coalesce(adh, 0) / o end as avg_delivery_hours,
  case when o <> 0 then coalesce(pr, 0) / o end as problem_rate,
  case when o + k <> 0 then 100.0 * k / (o + k) end as cancel_rate_pct,
  case when o <> 0 then 100.0 * r / o end as return_rate_pct,
  case when ndo <> 0 then 100.0 * nd / ndo end as not_delivered_pct,
  case when gp <> 0 then 100.0 * (cast(g as double) - gp) / gp end as gmv_change_pct
from g where o is not null or g is not null or gp is not null
"""

BRAND_SHARES_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-03-01' and date '2026-03-31' and marketplace_id in (1, 2)
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), g as (
  select marketplace_id, brand, sum(gmv) as gmv,
    sum(new_buyers) filter (where new_buyers is not null and buyers is not null) as nb,
    sum(buyers) filter (where new_buyers is not null and buyers is not null) as bb,
    sum(ad_spend) as sp
  from b group by all
)
select marketplace_id, brand, gmv,
  case when sum(gmv) over (partition by marketplace_id) <> 0
       then 100.0 * cast(gmv as double) / sum(gmv) over (partition by marketplace_id) end
    as share_pct,
  case when bb <> 0 then 100.0 * nb / bb end as new_buyer_pct,
  case when gmv <> 0 then 100.0 * cast(sp as double) / cast(gmv as double) end as ads_pct
from g
"""

CHANNEL_VIEW_SQL = """
with f as (
  select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)
  where d.date between date '2026-03-01' and date '2026-03-31'
), b as (
  select marketplace_id, brand, sum(gmv) as gmv, sum(visitors) as visitors,
    sum(unique_buyers) as unique_buyers, sum(gmv_video) as v, sum(gmv_live) as l,
    sum(gmv_card) as c,
    case when sum(visitors) <> 0 then 100.0 * sum(unique_buyers) / sum(visitors) end as conv
  from f group by all
), t as (
  select marketplace_id, 'TOTAL' as brand, sum(gmv) as gmv, sum(visitors) as visitors,
    sum(unique_buyers) as unique_buyers, sum(v) as v, sum(l) as l, sum(c) as c,
    case when marketplace_id = 1 then avg(conv)
         when sum(visitors) <> 0 then 100.0 * sum(unique_buyers) / sum(visitors) end as conv
  from b group by marketplace_id
), u as (select * from b union all select * from t),
w as (select *, coalesce(v, 0) + coalesce(l, 0) + coalesce(c, 0) as base from u)
select marketplace_id, brand, gmv, visitors, unique_buyers, conv as conversion_pct,
  case when marketplace_id = 1 and base <> 0 then 100.0 * coalesce(v, 0) / base end as video_share,
  case when marketplace_id = 1 and base <> 0 then 100.0 * coalesce(l, 0) / base end as live_share,
  case when marketplace_id = 1 and base <> 0 then 100.0 * coalesce(c, 0) / base end as card_share,
  case when marketplace_id = 1 then gmv - base end as content_gap
from w
"""

CHANNEL_COST_ROWS_SQL = """
with f as (
  select d.*, s.brand_key as brand from daily_fact d join shops s using (loja_id)
  where d.date between date '2026-03-01' and date '2026-03-31'
), g as (
  select brand, marketplace_id, sum(gmv) as gmv, sum(ad_spend) as sp, sum(ad_revenue) as rv,
         sum(total_fees) as fees, sum(seller_shipping_cost) as ship
  from f group by all
), r as (
  select brand, marketplace_id, gmv,
    marketplace_id in (2, 3) and sp is not null as ads_available,
    fees is not null as cost_available,
    marketplace_id in (2, 3) and ship is not null as shipping_available,
    case when marketplace_id in (2, 3) and sp is not null and gmv <> 0
         then 100.0 * cast(sp as double) / cast(gmv as double) end as ads_gmv_pct,
    case when marketplace_id in (2, 3) and sp is not null and sp <> 0
         then cast(rv as double) / cast(sp as double) end as roas,
    case when fees is not null and gmv <> 0
         then 100.0 * abs(cast(fees as double)) / cast(gmv as double) end as cost_pct,
    case when marketplace_id in (2, 3) and ship is not null and gmv <> 0
         then 100.0 * cast(ship as double) / cast(gmv as double) end as shipping_pct
  from g
), stats as (
  select marketplace_id,
    case when count(gmv) >= 2 then median(gmv) end as m_gmv,
    case when count(ads_gmv_pct) >= 2 then median(ads_gmv_pct) end as m_ads,
    case when count(roas) >= 2 then median(roas) end as m_roas,
    case when count(cost_pct) >= 2 then median(cost_pct) end as m_cost,
    case when count(shipping_pct) >= 2 then median(shipping_pct) end as m_ship,
    case when count(gmv) >= 2 then list_sort(list(gmv))[
      cast(round_even(0.75 * (count(gmv) - 1), 0) as integer) + 1] end as p_gmv,
    case when count(ads_gmv_pct) >= 2 then list_sort(list(ads_gmv_pct))[
      cast(round_even(0.75 * (count(ads_gmv_pct) - 1), 0) as integer) + 1] end as p_ads,
    case when count(roas) >= 2 then list_sort(list(roas))[
      cast(round_even(0.75 * (count(roas) - 1), 0) as integer) + 1] end as p_roas,
    case when count(cost_pct) >= 2 then list_sort(list(cost_pct))[
      cast(round_even(0.75 * (count(cost_pct) - 1), 0) as integer) + 1] end as p_cost,
    case when count(shipping_pct) >= 2 then list_sort(list(shipping_pct))[
      cast(round_even(0.75 * (count(shipping_pct) - 1), 0) as integer) + 1] end as p_ship
  from r group by marketplace_id
)
select * from r
union all
select 'MEDIAN', marketplace_id, m_gmv, null, null, null, m_ads, m_roas, m_cost, m_ship from stats
union all
select 'P75', marketplace_id, p_gmv, null, null, null, p_ads, p_roas, p_cost, p_ship from stats
"""

ADS_ALERTS_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-06-24' and date '2026-06-30'
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), g as (
  select brand, marketplace_id, sum(ad_spend) as spend, sum(ad_revenue) as revenue
  from b group by all
), a as (
  select *, case when spend <> 0 then cast(revenue as double) / cast(spend as double) end as roas
  from g
)
select brand, marketplace_id, 'spend_no_sales' as alert, spend, revenue, roas from a
where spend > 0 and (revenue is null or revenue = 0)
union all
select brand, marketplace_id, 'low_roas', spend, revenue, roas from a
where spend > 500 and roas < 3
"""

GMV_PER_MILLE_SQL = """
with b as (
  select * from brand_daily
  where ref_date between date '2026-03-01' and date '2026-03-31' and marketplace_id = 1
    and brand in (select brand_key from shops where active)
  qualify row_number() over (partition by ref_date, marketplace_id, brand
                             order by loaded_at desc nulls last, gmv desc nulls last,
                                      orders desc nulls last) = 1
), g as (select brand, sum(gmv) as gmv, sum(page_views) as views, sum(total_fees) as fees
         from b group by brand)
select brand, gmv, views,
  case when views <> 0 then cast(gmv as double) / views * 1000 end as gmv_per_mille,
  case when gmv <> 0 then 100.0 * abs(cast(fees as double)) / cast(gmv as double) end as fee_pct
from g
"""

BRAND_CONCENTRATION_SQL = """
with m as (""" + BRAND_MATRIX_SQL + """),
p as (select *, row_number() over (partition by marketplace_id order by gmv desc, brand) as r
      from m where gmv > 0),
g as (select marketplace_id, count(*) as n, sum(gmv) as t, max(gmv) as top1,
             sum(gmv) filter (where r <= 3) as top3 from p group by marketplace_id),
ch as (select distinct marketplace_id from m)
select ch.marketplace_id, coalesce(n, 0) as positive_brands,
  case when coalesce(n, 0) >= 1 and t <> 0 then 100.0 * cast(top1 as double) / cast(t as double) end
    as top1_share_pct,
  case when coalesce(n, 0) >= 3 and t <> 0 then 100.0 * cast(top3 as double) / cast(t as double) end
    as top3_share_pct
from ch left join g using (marketplace_id)
"""

BRAND_MOVEMENTS_SQL = """
with m as (""" + BRAND_MATRIX_SQL + """),
e as (select *, gmv - gmv_prev as delta,
             case when gmv - gmv_prev > 0 then 'gain' when gmv - gmv_prev < 0 then 'drop' end
               as direction
      from m where gmv_prev >= 1000),
r as (select *, row_number() over (partition by direction
                                   order by abs(delta) desc, brand, marketplace_id) as rank
      from e where direction is not null),
x as (select count(*) filter (where gmv_prev < 1000) as excluded from m)
select direction, rank, brand, marketplace_id, delta, change_pct, excluded from r, x where rank <= 5
"""

GROWTH_CHANGES_SQL = """
with b as (""" + BRAND_TABLE_SQL + """),
e as (select * from b where gmv_prev >= 10000 and change_pct is not null),
r as (
  select 'growth' as direction, row_number() over (order by change_pct desc, brand) as rank, *
  from e where change_pct > 0
  union all
  select 'fall', row_number() over (order by change_pct asc, brand), * from e where change_pct < 0
)
select direction, rank, brand, change_pct, gmv_total,
  case when direction = 'fall' and change_pct <= -30 then 'high' else 'normal' end as severity
from r where rank <= 3
"""


CHANNEL_TREND_SQL = """
with b as (
  select date >= date '2026-04-01' as cur, date as bucket,
    sum(gmv) filter (where marketplace_id = 1) as g1, sum(gmv) filter (where marketplace_id = 2) as g2,
    sum(gmv) filter (where marketplace_id = 3) as g3
  from daily_fact where date between date '2025-12-31' and date '2026-06-30' group by all
), n as (select *, g1 + g2 + g3 as total, row_number() over (partition by cur order by bucket) as n
         from b)
select c.bucket, c.g1, c.g2, c.g3, c.total, p.bucket, p.g1, p.g2, p.g3, p.total
from n c left join n p on p.n = c.n and not p.cur where c.cur
"""

BRAND_WINDOW_SUMMARY_SQL = """
with r as (
  select s.brand_key as brand, f.*, date_diff('day', f.date, date '2026-07-01') as ago
  from daily_fact f join shops s on s.loja_id = f.loja_id
), g as (
  select brand, w.days, sum(gmv) filter (where ago <= w.days) as gmv,
    sum(orders) filter (where ago <= w.days) as orders,
    sum(ad_spend) filter (where ago <= w.days and marketplace_id <> 1) as ad_spend,
    sum(gmv) filter (where ago > w.days) as gmv_prev
  from r, (values (7), (14), (30)) as w(days) where ago between 1 and 2 * w.days group by all
)
select brand, days, gmv, orders, ad_spend, cast(gmv as double) / nullif(orders, 0), gmv_prev,
  100.0 * cast(gmv - gmv_prev as double) / nullif(cast(gmv_prev as double), 0) from g
"""
