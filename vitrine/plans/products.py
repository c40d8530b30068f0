"""Product queries: Pareto classes, paged product lists, listing opportunity map and action lists,
plus invariants and reconciliation of the monthly product fact.

The Pareto running share uses the value-bucketed running sum of :mod:`vitrine.operators.ranking`, so
ranking all products never funnels them into one partition. Paged lists take the top
``offset + limit`` rows first (each task keeps its own best rows), then number only those.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, pct, ratio
from vitrine.functions.lookups import BAZAAR_CANCELED, BAZAAR_COMPLETED
from vitrine.operators.dedup import latest_per_key, winning_file_lines
from vitrine.operators.ranking import (kth_smallest, pareto, pareto_class, running_sums,
                                       share_before, top_k)
from vitrine.plans import bazaar as B
from vitrine.plans import exports as X
from vitrine.plans.period import MARCH_2026, Period
from vitrine.sources.tables import Tables

PRODUCT_KEY = ("brand", "sku_ref_key", "product_name")
MONTH_SORTS = ("gmv", "units_sold", "cancel_rate_pct", "unique_buyers")
PARETO_CLASSES = ("A", "B", "C", "D")


def _month_filter(d0: dt.date, d1: dt.date) -> Column:
    return F.col("ref_month").between(F.lit(d0), F.lit(d1))


def pareto_products(pmf: DataFrame, d0: dt.date = dt.date(2026, 1, 1),
                    d1: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Monthly product rows of [d0, d1] summed per product and classed A–D by share before it."""
    prods = pmf.filter(_month_filter(d0, d1)).groupBy(*PRODUCT_KEY).agg(
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.sum("units_sold").cast("long").alias("units"))
    return pareto(prods, "gmv", [F.col(k).asc() for k in PRODUCT_KEY])


def pareto_classes(t: Tables) -> DataFrame:
    p = pareto_products(B.product_month_fact(t))
    return p.select(*PRODUCT_KEY, "gmv", "prev_share", "class")


def pareto_summary(t: Tables) -> DataFrame:
    """Exactly four cards A–D, empty classes included."""
    p = pareto_products(B.product_month_fact(t))
    g = p.groupBy("class").agg(F.count(F.lit(1)).alias("products"), F.sum("gmv").alias("gmv"),
                               F.sum("units").alias("units"))
    total = p.agg(F.sum("gmv").alias("_total"), F.lit(1).alias("_k"))
    cards = t.spark.createDataFrame([(c,) for c in PARETO_CLASSES], "class STRING")
    j = (cards.join(g, "class", "left").withColumn("_k", F.lit(1)).join(total, "_k", "left"))
    gmv = F.coalesce(F.col("gmv"), F.lit(0))
    return j.select("class", F.coalesce(F.col("products"), F.lit(0)).cast("long").alias("products"),
                    gmv.cast("decimal(28,2)").alias("gmv"),
                    F.coalesce(pct(gmv, "_total"), F.lit(0.0)).alias("share_pct"),
                    ratio("gmv", "units").alias("avg_price"))


def _positive(value: str) -> Column:
    return F.when(F.col(value) > 0, F.col(value)).otherwise(F.lit(0))


def brand_product_lists(t: Tables) -> DataFrame:
    """Every brand's own product list per month: position by GMV and Pareto class among the brand's
    products of that month. Products without sales keep their position and have no class."""
    rows = B.product_month_fact(t).select(
        "ref_month", *PRODUCT_KEY, "gmv", "units_sold", "cancel_rate_pct",
        _positive("gmv").alias("_sold"))
    ranked = running_sums(rows, "_sold", [F.col("gmv").desc_nulls_last(), F.col("sku_ref_key").asc(),
                                          F.col("product_name").asc()], by=("ref_month", "brand"))
    sold = F.col("gmv") > 0
    return ranked.select(
        "ref_month", *PRODUCT_KEY, F.col("position").cast("int").alias("position"), "gmv",
        "units_sold", "cancel_rate_pct", F.when(sold, share_before()).alias("prev_share"),
        F.when(sold, pareto_class(share_before())).alias("class"))


def product_class_cards(t: Tables, p: Period = MARCH_2026) -> DataFrame:
    """Pareto cards of channel 1 (products of one month) and channel 2 (current listings), for each
    active brand and for all of them together ('ALL'); always four classes per scope."""
    brands = F.broadcast(t.active_shops.select("brand").distinct())
    daily = (_daily_products(t, p).join(brands, "brand").groupBy("brand", "product_id")
             .agg(F.sum("gmv").alias("gmv"), F.sum("items_sold").alias("units"))
             .select(F.lit(1).alias("marketplace_id"), "brand",
                     F.col("product_id").cast("string").alias("product"), "gmv", "units"))
    listed = active_listings(t).select(
        F.lit(2).alias("marketplace_id"), "brand", F.col("item_id").alias("product"),
        F.col("gross_revenue").alias("gmv"), F.col("units_sold").alias("units"))
    scoped = (daily.unionByName(listed)
              .withColumn("scope", F.explode(F.array("brand", F.lit("ALL"))))
              .withColumn("_sold", _positive("gmv")))
    ranked = running_sums(scoped, "_sold", [F.col("_sold").desc(), F.col("brand"), F.col("product")],
                          by=("marketplace_id", "scope"))
    classed = ranked.withColumn("class", F.when(F.col("gmv") > 0, pareto_class(share_before())))
    in_class = {c: F.col("class") == c for c in PARETO_CLASSES}
    per_scope = classed.groupBy("marketplace_id", F.col("scope").alias("brand")).agg(
        *[count_if(x).alias(f"_n{c}") for c, x in in_class.items()],
        *[F.sum(F.when(x, F.col("gmv"))).alias(f"_gmv{c}") for c, x in in_class.items()],
        count_if(F.col("class").isNull()).alias("_excluded"), F.sum("_sold").alias("_total"),
        F.sum(F.when(F.col("class").isNotNull(), F.col("units"))).alias("_units"))
    scopes = (brands.union(t.spark.range(1).select(F.lit("ALL")))
              .select(F.explode(F.array(F.lit(1), F.lit(2))).alias("marketplace_id"), "brand"))
    cards = F.explode(F.array(*[F.struct(F.lit(c).alias("class"), F.col(f"_n{c}").alias("n"),
                                         F.col(f"_gmv{c}").alias("gmv")) for c in PARETO_CLASSES]))
    gmv = F.coalesce(F.col("card.gmv"), F.lit(0))
    return (scopes.join(per_scope, ["marketplace_id", "brand"], "left").withColumn("card", cards)
            .select("marketplace_id", "brand", "card.class",
                    F.coalesce("card.n", F.lit(0)).cast("long").alias("products"),
                    gmv.cast("decimal(28,2)").alias("gmv"),
                    F.coalesce(pct(gmv, "_total"), F.lit(0.0)).alias("share_pct"),
                    F.coalesce("_excluded", F.lit(0)).cast("long").alias("excluded_products"),
                    F.when(F.col("_units") > 0, ratio("_total", "_units")).alias("avg_price")))


def _page(df: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    ranked = top_k(df, [], order, offset + limit, rank_col="position")
    return ranked.filter(F.col("position") > offset).withColumn(
        "position", (F.col("position") - offset).cast("int"))


def product_list_month(t: Tables, p: Period = MARCH_2026, sort: str = "gmv", descending: bool = True,
                       offset: int = 0, limit: int = 50) -> DataFrame:
    """Paged monthly product list with Pareto class over the month, safe sort, stable tie-break."""
    pmf = B.product_month_fact(t).filter(F.col("ref_month") == F.lit(p.start))
    classes = pareto(pmf.select(*PRODUCT_KEY, "gmv"), "gmv",
                     [F.col(k).asc() for k in PRODUCT_KEY]).select(*PRODUCT_KEY, "class")
    rows = pmf.join(classes, list(PRODUCT_KEY), "left")
    col = sort if sort in MONTH_SORTS else "gmv"
    first = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    page = _page(rows, [first, *[F.col(k).asc() for k in PRODUCT_KEY]], offset, limit)
    return page.select("position", *PRODUCT_KEY, "gmv", "units_sold", "cancel_rate_pct", "class")


def active_listings(t: Tables) -> DataFrame:
    return t.listing_snapshot.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")


def product_list_snapshot(t: Tables, offset: int = 0, limit: int = 100) -> DataFrame:
    ls = active_listings(t)
    classes = pareto(ls.select("item_id", "gross_revenue"), "gross_revenue",
                     [F.col("item_id").asc()]).select("item_id", "class")
    rows = ls.join(classes, "item_id", "left")
    page = _page(rows, [F.col("gross_revenue").desc_nulls_last(), F.col("item_id").asc()],
                 offset, limit)
    return page.select("position", "item_id", "brand", "title", "gross_revenue", "units_sold",
                       "ad_spend", "ad_roas", "class")


def _daily_products(t: Tables, p: Period) -> DataFrame:
    return (t.product_daily.filter(F.col("ref_date").between(F.lit(p.start), F.lit(p.end)))
            .dropDuplicates())


def product_days(rows: DataFrame, t: Tables) -> DataFrame:
    """Channel-1 product fact: one row per day, active brand and product of the given
    ``product_daily`` rows. Rows repeated in full count once; rates are weighted means."""
    rating, problem = (F.when(~F.isnan(c), F.col(c)) for c in ("rating_avg", "problem_rate"))
    newest = F.struct("loaded_at", "product_name")

    def weighted(rate: Column, weight: str) -> Column:
        return ratio(F.sum(rate * F.col(weight)), F.sum(F.when(rate.isNotNull(), F.col(weight))))

    return (rows.join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi")
            .dropDuplicates().groupBy(F.col("ref_date").alias("date"), "brand", "product_id")
            .agg(F.trim(F.max_by("product_name", newest)).alias("product_name"),
                 F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
                 *[F.sum(c).alias(c) for c in ("orders", "items_sold")],
                 *[F.sum(c).cast("decimal(28,2)").alias(c)
                   for c in ("gmv_video", "gmv_live", "gmv_product_card")],
                 F.sum("page_views").alias("page_views"),
                 weighted(rating, "total_ratings").alias("rating"),
                 weighted(problem, "orders").alias("problem_rate")))


def top_products_month(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` best-selling channel-1 products of every brand and month, under their newest name,
    with their share of the brand's month."""
    rows = t.product_daily.dropDuplicates().withColumn("month", F.trunc("ref_date", "month"))
    newest = F.struct("ref_date", "loaded_at", "product_name")
    sold = rows.groupBy("month", "brand", "product_id").agg(
        F.trim(F.max_by("product_name", newest)).alias("product_name"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"), F.sum("orders").alias("orders"))
    total = sold.groupBy("month", "brand").agg(F.sum("gmv").alias("_total"))
    best = top_k(sold, ["month", "brand"],
                 [F.col("gmv").desc_nulls_last(), F.col("product_id").asc()], k)
    return best.join(total, ["month", "brand"]).select(
        "month", "brand", "rank", "product_id", "product_name", "gmv", "orders",
        pct("gmv", "_total").alias("share_pct"))


def _latest_names(rows: DataFrame) -> DataFrame:
    named = rows.select("product_id", "brand", "ref_date", "loaded_at",
                        F.trim("product_name").alias("product_name"))
    return latest_per_key(named, ["product_id"],
                          [F.col("ref_date"), F.col("loaded_at"), F.col("product_name")]
                          ).select("product_id", "brand", "product_name")


def product_list_daily(t: Tables, p: Period = MARCH_2026) -> DataFrame:
    """Channel-1 products over a period: latest name, sums, weighted rating and problem rate."""
    rows = _daily_products(t, p)
    both = F.col("rating_avg").isNotNull() & F.col("total_ratings").isNotNull()
    has_pr = F.col("problem_rate").isNotNull()
    g = rows.groupBy("product_id").agg(
        *[F.sum(c).alias(c) for c in ("gmv", "orders", "items_sold", "gmv_video", "gmv_live",
                                     "gmv_product_card")],
        F.sum(F.when(both, F.col("rating_avg") * F.col("total_ratings"))).alias("_rw"),
        F.sum(F.when(both, F.col("total_ratings"))).alias("_rn"),
        F.sum(F.when(has_pr, F.col("problem_rate") * F.col("orders"))).alias("_pw"),
        F.sum(F.when(has_pr, F.col("orders"))).alias("_po"))
    j = g.join(_latest_names(rows), "product_id")
    return j.select(
        "product_id", "brand", "product_name", F.col("gmv").cast("decimal(28,2)"),
        F.col("orders").cast("long"), F.col("items_sold").cast("long"),
        *[F.col(c).cast("decimal(28,2)") for c in ("gmv_video", "gmv_live", "gmv_product_card")],
        ratio("_rw", "_rn").alias("rating"), ratio("_pw", "_po").alias("problem_rate"))


def top_products_30d(t: Tables, p: Period = Period.of("2026-06-01", "2026-06-30"),
                     k: int = 25) -> DataFrame:
    rows = _daily_products(t, p)
    g = rows.groupBy("product_id").agg(F.sum("gmv").alias("gmv"), F.sum("orders").alias("orders"))
    total = g.agg(F.sum("gmv").alias("_total"), F.lit(1).alias("_k"))
    top = top_k(g, [], [F.col("gmv").desc(), F.col("product_id").asc()], k)
    j = (top.join(_latest_names(rows), "product_id", "left").withColumn("_k", F.lit(1))
         .join(total, "_k"))
    return j.select("rank", "product_id", "product_name", F.col("gmv").cast("decimal(28,2)"),
                    F.col("orders").cast("long"), pct("gmv", "_total").alias("share_pct"))


# ----------------------------------------------------------------------------- listings


def opportunity_classes(t: Tables, roas_line: float = 8.0) -> tuple[DataFrame, object, int]:
    """Listings with their opportunity class, the observed-median GMV reference and its basis."""
    u = (active_listings(t).filter(F.col("product_status").isNotNull())
         .withColumn("gmv", F.coalesce(F.col("gross_revenue"), F.lit(0)).cast("decimal(14,2)")))
    positive = u.filter(F.col("gmv") > 0).select("gmv")
    basis = positive.count()
    reference = kth_smallest(positive, "gmv", -(-basis // 2)) if basis else None
    ref = F.lit(reference).cast("decimal(14,2)")
    roas = F.col("ad_roas")
    cls = (F.when(F.col("ad_spend").isNull() | (F.col("ad_spend") <= 0), F.lit("no_ads"))
           .when(roas.isNull(), F.lit("roas_unknown"))
           .when(ref.isNull(), F.lit("unclassified"))
           .when((roas >= roas_line) & (F.col("gmv") >= ref), F.lit("scale"))
           .when(roas >= roas_line, F.lit("test"))
           .when(F.col("gmv") >= ref, F.lit("monitor")).otherwise(F.lit("reduce")))
    return u.withColumn("class", cls), reference, basis


def opportunity_map(t: Tables) -> DataFrame:
    u, reference, basis = opportunity_classes(t)
    return u.groupBy("class").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
        F.coalesce(F.sum("ad_spend"), F.lit(0)).cast("decimal(28,2)").alias("ad_spend")).select(
        "class", "listings", "gmv", "ad_spend",
        F.lit(reference).cast("decimal(14,2)").alias("reference"),
        F.lit(basis).cast("long").alias("basis"))


def opportunity_top(t: Tables, k: int = 10) -> DataFrame:
    u, _, _ = opportunity_classes(t)
    q = u.filter(F.col("class").isin("scale", "test", "monitor", "reduce"))
    r = top_k(q, ["class"], [F.col("ad_spend").desc(), F.col("gmv").desc(), F.col("brand").asc(),
                             F.col("item_id").asc()], k)
    return r.select("class", "rank", "item_id", "brand", "title", "gmv", "ad_spend", "ad_roas")


def action_list_members(t: Tables) -> DataFrame:
    """Every listing meeting an action list's condition, with the list and its sort amount."""
    ls = active_listings(t)
    spend = F.col("ad_spend")
    urgent = (spend > 0) & (F.col("units_sold") == 0)
    scale = (spend > 0) & (F.col("units_sold") > 0) & (F.col("ad_roas") >= 8)
    organic = (F.col("units_sold") > 0) & (spend.isNull() | (spend == 0))
    parts = []
    for name, cond, amount in (("urgent", urgent, "ad_spend"), ("scale", scale, "gross_revenue"),
                               ("organic", organic, "gross_revenue")):
        parts.append(ls.filter(F.coalesce(cond, F.lit(False))).withColumn("list", F.lit(name))
                     .withColumn("amount", F.col(amount)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LIST_LIMITS = {"urgent": 30, "scale": 20, "organic": 20}


def top_lists(t: Tables) -> DataFrame:
    m = action_list_members(t)
    totals = m.groupBy("list").agg(F.count(F.lit(1)).cast("long").alias("list_total"))
    ranked = top_k(m, ["list"], [F.col("amount").desc(), F.col("item_id").asc()],
                   max(LIST_LIMITS.values()))
    limit = F.create_map(*[F.lit(x) for kv in LIST_LIMITS.items() for x in kv])
    kept = ranked.filter(F.col("rank") <= F.try_element_at(limit, F.col("list")))
    return kept.join(totals, "list").select("list", "rank", "item_id", "brand", "gross_revenue",
                                            "ad_spend", "ad_roas", "list_total")


def priority_cards(t: Tables, k: int = 5) -> DataFrame:
    m = action_list_members(t)
    totals = m.groupBy("list").agg(F.count(F.lit(1)).cast("long").alias("listings"),
                                   F.sum("amount").cast("decimal(28,2)").alias("_list_amount"))
    ranked = top_k(m, ["list"], [F.col("amount").desc(), F.col("item_id").asc()], k)
    return ranked.join(totals, "list").select(
        "list", "rank", "item_id", F.col("amount").cast("decimal(14,2)").alias("contribution"),
        "listings", F.col("_list_amount").alias("amount"))


def status_signals(t: Tables) -> DataFrame:
    ls = active_listings(t)
    return ls.groupBy("product_status").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.sum("gross_revenue").cast("decimal(28,2)").alias("gmv"),
        F.sum("ad_spend").cast("decimal(28,2)").alias("ad_spend"),
        F.avg(F.when(F.col("ad_roas") > 0, F.col("ad_roas"))).alias("mean_positive_roas"),
        count_if(F.col("ad_spend") > 0).cast("long").alias("with_ads"))


def curve_class_share(t: Tables) -> DataFrame:
    ls = active_listings(t)
    g = ls.groupBy("brand", "curve_class").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.sum("gross_revenue").cast("decimal(28,2)").alias("gmv"))
    brand_total = F.sum("gmv").over(Window.partitionBy("brand"))
    return g.select("brand", "curve_class", "listings", "gmv",
                    pct("gmv", brand_total).alias("share_pct"))


# ----------------------------------------------------------------------------- product fact checks


def product_invariants_of(pmf: DataFrame, last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    key = ["ref_month", *PRODUCT_KEY]
    dup = pmf.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("v"))
    total = F.col("completed_orders") + F.col("canceled_orders")
    expected = F.when(total > 0, F.col("canceled_orders") * 100.0 / total)
    mismatch = (F.coalesce(F.abs(F.col("cancel_rate_pct") - expected) > 0.01, F.lit(False))
                | (F.col("cancel_rate_pct").isNull() & F.coalesce(total > 0, F.lit(False))))
    incoherent = ((F.col("completed_orders") == 0)
                  & ((F.col("gmv") != 0) | (F.col("units_sold") != 0)
                     | (F.col("unique_buyers") != 0)))
    flags = pmf.agg(
        count_if(F.greatest(*[F.col(k).isNull() for k in key])).alias("null_key"),
        count_if((F.col("gmv") < 0) | (F.col("units_sold") < 0) | (F.col("completed_orders") < 0)
                 | (F.col("canceled_orders") < 0)).alias("negative"),
        count_if(incoherent).alias("cancel_only_incoherent"),
        count_if(mismatch).alias("rate_mismatch"),
        count_if(F.col("ref_month") > F.lit(last_month)).alias("future_month"))
    names = ["null_key", "negative", "cancel_only_incoherent", "rate_mismatch", "future_month"]
    long = flags.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("violations"))
        for n in names])).alias("c")).select("c.*")
    return dup.select(F.lit("duplicate_key").alias("check"),
                      F.col("v").cast("long").alias("violations")).unionByName(long)


def product_invariants(t: Tables) -> DataFrame:
    return product_invariants_of(B.product_month_fact(t))


def product_source_recon(t: Tables) -> DataFrame:
    pmf = B.product_month_fact(t)
    fact = pmf.groupBy("brand", F.col("ref_month").alias("month")).agg(
        F.sum("gmv").alias("fact_gmv"), F.sum("units_sold").alias("fact_units"),
        F.sum("completed_orders").alias("_fc"), F.sum("canceled_orders").alias("_fk"))
    lines = winning_file_lines(X.typed_order_lines(t))
    done = F.col("order_status") == BAZAAR_COMPLETED
    canc = F.col("order_status") == BAZAAR_CANCELED
    src = lines.groupBy("brand", F.trunc("order_created_at", "month").alias("month")).agg(
        F.sum(F.when(done, F.col("product_subtotal"))).alias("source_gmv"),
        F.sum(F.when(done, F.col("quantity"))).alias("source_units"),
        count_if(done).alias("_sc"), count_if(canc).alias("_sk"))
    j = fact.join(src, ["brand", "month"], "full_outer")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in
         ("fact_gmv", "source_gmv", "fact_units", "source_units", "_fc", "_sc", "_fk", "_sk")}
    ok = ((z["fact_gmv"] == z["source_gmv"]) & (z["fact_units"] == z["source_units"])
          & (z["_fc"] == z["_sc"]) & (z["_fk"] == z["_sk"]))
    return j.select("brand", "month", z["fact_gmv"].cast("decimal(24,2)").alias("fact_gmv"),
                    z["source_gmv"].cast("decimal(24,2)").alias("source_gmv"),
                    (z["fact_gmv"] - z["source_gmv"]).cast("decimal(24,2)").alias("gmv_diff"),
                    z["fact_units"].cast("long").alias("fact_units"),
                    z["source_units"].cast("long").alias("source_units"), ok.alias("ok"))


def plausibility_ratio(t: Tables, fact: DataFrame | None = None, low: float = 0.40,
                       high: float = 1.10, last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    from vitrine.plans.kpis import fact_with_brand
    pmf = B.product_month_fact(t).groupBy("brand", F.col("ref_month").alias("month")).agg(
        F.sum("gmv").alias("product_gmv"))
    f = fact_with_brand(t, fact).filter(F.col("marketplace_id") == 3)
    daily = f.groupBy("brand", F.trunc("date", "month").alias("month")).agg(
        F.sum("gmv").alias("daily_gmv"))
    j = pmf.join(daily, ["brand", "month"], "full_outer")
    r = ratio("product_gmv", "daily_gmv")
    status = (F.when(F.col("month") > F.lit(last_month), F.lit("future"))
              .when(r.isNull(), F.lit("no_daily"))
              .when((r >= low) & (r <= high), F.lit("ok")).otherwise(F.lit("implausible")))
    return j.select("brand", "month", F.col("product_gmv").cast("decimal(24,2)"),
                    F.col("daily_gmv").cast("decimal(24,2)"), r.alias("ratio"), status.alias("status"))


EXPORT_COLUMNS = ("brand", "sku_ref", "product_name", "variation_name", "gmv", "units_sold",
                  "completed_orders", "canceled_orders", "cancel_rate_pct", "unique_buyers",
                  "avg_price")
EXPORT_SCHEMA = ("brand STRING, sku_ref STRING, product_name STRING, variation_name STRING, "
                 "gmv DECIMAL(24,2), units_sold BIGINT, completed_orders BIGINT, "
                 "canceled_orders BIGINT, cancel_rate_pct DOUBLE, unique_buyers BIGINT, "
                 "avg_price DOUBLE")


def product_export_rows(t: Tables, p: Period = MARCH_2026) -> DataFrame:
    pmf = B.product_month_fact(t).filter(F.col("ref_month") == F.lit(p.start))
    return pmf.orderBy(F.col("gmv").desc(), *[F.col(k).asc() for k in PRODUCT_KEY]).select(
        *EXPORT_COLUMNS)


def product_csv_export(t: Tables, out_dir: str, p: Period = MARCH_2026) -> DataFrame:
    """Write the month's product list as one UTF-8 CSV file with a header, in the fixed column order,
    and return the rows read back from that file."""
    path = f"{out_dir.rstrip('/')}/product_export_{p.start:%Y%m}_{uuid.uuid4().hex[:12]}"
    text = {"header": "true", "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}  # a quote inside a value is doubled
    product_export_rows(t, p).coalesce(1).write.options(**text).csv(path)
    return t.spark.read.schema(EXPORT_SCHEMA).options(**text, multiLine="true").csv(path)


# DuckDB statements of listing queries (same tables as views); tests compare them with the queries.
STATUS_SIGNALS_SQL = """
select product_status, count(*) as listings, sum(gross_revenue) as gmv, sum(ad_spend) as ad_spend,
  avg(ad_roas) filter (where ad_roas > 0) as mean_positive_roas,
  count(*) filter (where ad_spend > 0) as with_ads
from listing_snapshot
where brand in (select brand_key from shops where active)
group by product_status
"""

CURVE_CLASS_SHARE_SQL = """
with g as (
  select brand, curve_class, count(*) as listings, sum(gross_revenue) as gmv
  from listing_snapshot where brand in (select brand_key from shops where active)
  group by all
)
select brand, curve_class, listings, gmv,
  case when sum(gmv) over (partition by brand) <> 0
       then 100.0 * gmv / sum(gmv) over (partition by brand) end as share_pct
from g
"""

TOP_LISTS_SQL = """
with l as (select * from listing_snapshot where brand in (select brand_key from shops where active)),
m as (
  select 'urgent' as list, *, ad_spend as amount from l where ad_spend > 0 and units_sold = 0
  union all
  select 'scale', *, gross_revenue from l where ad_spend > 0 and units_sold > 0 and ad_roas >= 8
  union all
  select 'organic', *, gross_revenue from l
  where units_sold > 0 and (ad_spend is null or ad_spend = 0)
), r as (
  select *, row_number() over (partition by list order by amount desc, item_id) as rank,
         count(*) over (partition by list) as list_total from m
)
select list, rank, item_id, brand, gross_revenue, ad_spend, ad_roas, list_total from r
where rank <= case list when 'urgent' then 30 else 20 end
"""


class ProductInvariantViolation(RuntimeError):
    pass


def recent_months(df: DataFrame, today: dt.date, month_col: str = "ref_month") -> DataFrame:
    """Rows of the current and the previous calendar month of ``today`` (partition-pruned scan
    when the table is partitioned by month)."""
    first = F.trunc(F.add_months(F.lit(today), -1), "month")
    return df.filter((F.col(month_col) >= first)
                     & (F.col(month_col) <= F.trunc(F.lit(today), "month")))


def publish_product_months(t: Tables, table, today: dt.date) -> str:
    """Publish the monthly product fact: check its invariants, then replace only the current and
    previous month in the served table (older months stay as published)."""
    from vitrine.operators.publish import replace_window
    fresh = recent_months(B.product_month_fact(t), today)
    bad = product_invariants_of(fresh).filter(F.col("violations") > 0).collect()
    if bad:
        raise ProductInvariantViolation(f"invariants broken: {[r['check'] for r in bad]}")
    first = (today.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    current = table.read()
    merged = fresh if current is None else replace_window(
        current, fresh, "ref_month", first, today.replace(day=1), origin_col=None)
    return table.publish(merged, partition_by=("ref_month",))


# DuckDB statement of the Pareto classes over a product_month_fact view; a test compares it with
# pareto_classes (here the running share is a plain window over all products).
PARETO_CLASSES_SQL = """
with p as (
  select brand, sku_ref_key, product_name, sum(gmv) as gmv from product_month_fact
  where ref_month between date '2026-01-01' and date '2026-06-01'
  group by all having sum(gmv) > 0
), r as (
  select *,
    coalesce(sum(gmv) over (order by gmv desc, brand, sku_ref_key, product_name
                            rows between unbounded preceding and 1 preceding), 0) as before,
    sum(gmv) over () as total
  from p
), s as (
  select *, 100.0 * cast(before as double) / cast(total as double) as prev_share from r
)
select brand, sku_ref_key, product_name, gmv, prev_share,
  case when prev_share < 50 then 'A' when prev_share < 80 then 'B'
       when prev_share < 95 then 'C' else 'D' end as class
from s
"""


def over_product_fact_sql(statement: str) -> str:
    """A statement over a ``product_month_fact`` view made self-contained over the source tables."""
    from vitrine.plans.bazaar import PRODUCT_MONTH_FACT_SQL
    body = statement.strip()
    fact = f"product_month_fact as ({PRODUCT_MONTH_FACT_SQL})"
    if body[:4].lower() == "with":
        return f"with {fact},{body[4:]}"
    return f"with {fact}\n{body}"

PRODUCT_LIST_DAILY_SQL = """
with r as (select distinct * from product_daily
           where ref_date between date '2026-03-01' and date '2026-03-31'),
n as (
  select product_id, brand, trim(product_name) as product_name from r
  qualify row_number() over (partition by product_id
                             order by ref_date desc, loaded_at desc, trim(product_name) desc) = 1
), g as (
  select product_id, sum(gmv) as gmv, sum(orders) as orders, sum(items_sold) as items_sold,
    sum(gmv_video) as gmv_video, sum(gmv_live) as gmv_live, sum(gmv_product_card) as gmv_product_card,
    sum(rating_avg * total_ratings) filter (where rating_avg is not null and total_ratings is not null)
      as rw,
    sum(total_ratings) filter (where rating_avg is not null and total_ratings is not null) as rn,
    sum(problem_rate * orders) filter (where problem_rate is not null) as pw,
    sum(orders) filter (where problem_rate is not null) as po
  from r group by product_id
)
select g.product_id, n.brand, n.product_name, gmv, orders, items_sold, gmv_video, gmv_live,
  gmv_product_card, case when rn <> 0 then rw / rn end as rating,
  case when po <> 0 then pw / po end as problem_rate
from g join n using (product_id)
"""

TOP_PRODUCTS_30D_SQL = """
with r as (select distinct * from product_daily
           where ref_date between date '2026-06-01' and date '2026-06-30'),
n as (
  select product_id, trim(product_name) as product_name from r
  qualify row_number() over (partition by product_id
                             order by ref_date desc, loaded_at desc, trim(product_name) desc) = 1
), g as (select product_id, sum(gmv) as gmv, sum(orders) as orders from r group by product_id),
t as (select *, sum(gmv) over () as total,
             row_number() over (order by gmv desc, product_id) as rank from g)
select rank, t.product_id, n.product_name, gmv, orders,
  case when total <> 0 then 100.0 * cast(gmv as double) / cast(total as double) end as share_pct
from t left join n using (product_id) where rank <= 25
"""

OPPORTUNITY_MAP_SQL = """
with u as (
  select *, coalesce(gross_revenue, 0) as gmv from listing_snapshot
  where brand in (select brand_key from shops where active) and product_status is not null
), ref as (
  select quantile_disc(gmv, 0.5) as reference, count(*) as basis from u where gmv > 0
), c as (
  select u.*, ref.reference, ref.basis,
    case when ad_spend is null or ad_spend <= 0 then 'no_ads'
         when ad_roas is null then 'roas_unknown'
         when ref.reference is null then 'unclassified'
         when ad_roas >= 8 and gmv >= ref.reference then 'scale'
         when ad_roas >= 8 then 'test'
         when gmv >= ref.reference then 'monitor' else 'reduce' end as class
  from u, ref
)
select class, count(*) as listings, sum(gmv) as gmv, coalesce(sum(ad_spend), 0) as ad_spend,
  max(reference) as reference, max(basis) as basis
from c group by class
"""

PRIORITY_CARDS_SQL = """
with l as (select * from listing_snapshot where brand in (select brand_key from shops where active)),
m as (
  select 'urgent' as list, item_id, ad_spend as amount from l where ad_spend > 0 and units_sold = 0
  union all
  select 'scale', item_id, gross_revenue from l
  where ad_spend > 0 and units_sold > 0 and ad_roas >= 8
  union all
  select 'organic', item_id, gross_revenue from l
  where units_sold > 0 and (ad_spend is null or ad_spend = 0)
), r as (
  select *, row_number() over (partition by list order by amount desc, item_id) as rank,
    count(*) over (partition by list) as listings, sum(amount) over (partition by list) as total
  from m
)
select list, rank, item_id, amount as contribution, listings, total as amount from r where rank <= 5
"""

OPPORTUNITY_TOP_SQL = """
with u as (
  select *, coalesce(gross_revenue, 0) as gmv from listing_snapshot
  where brand in (select brand_key from shops where active) and product_status is not null
), ref as (select quantile_disc(gmv, 0.5) as reference from u where gmv > 0),
c as (
  select u.*,
    case when ad_spend is null or ad_spend <= 0 then 'no_ads'
         when ad_roas is null then 'roas_unknown'
         when ref.reference is null then 'unclassified'
         when ad_roas >= 8 and gmv >= ref.reference then 'scale'
         when ad_roas >= 8 then 'test'
         when gmv >= ref.reference then 'monitor' else 'reduce' end as class
  from u, ref
), r as (
  select *, row_number() over (partition by class
                               order by ad_spend desc, gmv desc, brand, item_id) as rank
  from c where class in ('scale', 'test', 'monitor', 'reduce')
)
select class, rank, item_id, brand, title, gmv, ad_spend, ad_roas from r where rank <= 10
"""

PRODUCT_LIST_SNAPSHOT_SQL = """
with l as (select * from listing_snapshot where brand in (select brand_key from shops where active)),
p as (
  select item_id,
    100.0 * cast(coalesce(sum(gross_revenue) over (order by gross_revenue desc, item_id
                 rows between unbounded preceding and 1 preceding), 0) as double)
      / cast(sum(gross_revenue) over () as double) as prev_share
  from l where gross_revenue > 0
), c as (
  select l.*, case when p.prev_share < 50 then 'A' when p.prev_share < 80 then 'B'
                   when p.prev_share < 95 then 'C' when p.prev_share is not null then 'D' end
    as class
  from l left join p using (item_id)
), r as (
  select *, row_number() over (order by gross_revenue desc nulls last, item_id) as position from c
)
select position, item_id, brand, title, gross_revenue, units_sold, ad_spend, ad_roas, class
from r where position <= 100
"""

PRODUCT_LIST_MONTH_SQL = """
with m as (select * from product_month_fact where ref_month = date '2026-03-01'),
p as (
  select brand, sku_ref_key, product_name,
    100.0 * cast(coalesce(sum(gmv) over (order by gmv desc, brand, sku_ref_key, product_name
                 rows between unbounded preceding and 1 preceding), 0) as double)
      / cast(sum(gmv) over () as double) as prev_share
  from m where gmv > 0
), c as (
  select m.*, case when p.prev_share < 50 then 'A' when p.prev_share < 80 then 'B'
                   when p.prev_share < 95 then 'C' when p.prev_share is not null then 'D' end
    as class
  from m left join p using (brand, sku_ref_key, product_name)
), r as (
  select *, row_number() over (order by gmv desc nulls last, brand, sku_ref_key, product_name)
    as position from c
)
select position, brand, sku_ref_key, product_name, gmv, units_sold, cancel_rate_pct, class
from r where position <= 50
"""

PRODUCT_INVARIANTS_SQL = """
with f as (select * from product_month_fact),
d as (select coalesce(sum(n), 0) as v from (
  select count(*) as n from f group by ref_month, brand, sku_ref_key, product_name
  having count(*) > 1))
select 'duplicate_key' as "check", v as violations from d
union all select 'null_key', count(*) filter (where ref_month is null or brand is null
  or sku_ref_key is null or product_name is null) from f
union all select 'negative', count(*) filter (where gmv < 0 or units_sold < 0
  or completed_orders < 0 or canceled_orders < 0) from f
union all select 'cancel_only_incoherent', count(*) filter (where completed_orders = 0
  and (gmv <> 0 or units_sold <> 0 or unique_buyers <> 0)) from f
union all select 'rate_mismatch', count(*) filter (where
  (completed_orders + canceled_orders > 0 and cancel_rate_pct is null)
  or abs(cancel_rate_pct - 100.0 * canceled_orders
         / nullif(completed_orders + canceled_orders, 0)) > 0.01) from f
union all select 'future_month', count(*) filter (where ref_month > date '2026-06-01') from f
"""

PLAUSIBILITY_RATIO_SQL = """
with p as (select brand, ref_month as month, sum(gmv) as product_gmv from product_month_fact
           group by all),
d as (select s.brand_key as brand, cast(date_trunc('month', f.date) as date) as month,
             sum(f.gmv) as daily_gmv
      from daily_fact f join shops s using (loja_id) where f.marketplace_id = 3 group by all),
j as (select coalesce(p.brand, d.brand) as brand, coalesce(p.month, d.month) as month,
             product_gmv, daily_gmv,
             case when daily_gmv <> 0 then cast(product_gmv as double) / cast(daily_gmv as double)
                  end as ratio
      from p full join d on d.brand = p.brand and d.month = p.month)
select brand, month, product_gmv, daily_gmv, ratio,
  case when month > date '2026-06-01' then 'future' when ratio is null then 'no_daily'
       when ratio between 0.40 and 1.10 then 'ok' else 'implausible' end as status
from j
"""


def over_both_facts_sql(statement: str) -> str:
    """A statement over ``product_month_fact`` and ``daily_fact`` views, made self-contained."""
    from vitrine.plans.bazaar import PRODUCT_MONTH_FACT_SQL
    from vitrine.plans.daily_fact import daily_fact_sql
    body = statement.strip()
    facts = (f"product_month_fact as ({PRODUCT_MONTH_FACT_SQL}), "
             f"daily_fact as ({daily_fact_sql()})")
    if body[:4].lower() == "with":
        return f"with {facts},{body[4:]}"
    return f"with {facts}\n{body}"


BRAND_PRODUCT_LISTS_SQL = """
with r as (
  select *, case when gmv > 0 then gmv else 0 end as sold from product_month_fact
), w as (
  select *, row_number() over o as position, sum(sold) over (partition by ref_month, brand) as total,
    coalesce(sum(sold) over (partition by ref_month, brand
      order by gmv desc nulls last, sku_ref_key, product_name
      rows between unbounded preceding and 1 preceding), 0) as before
  from r window o as (partition by ref_month, brand
                      order by gmv desc nulls last, sku_ref_key, product_name)
), s as (select *, case when gmv > 0 then 100.0 * before / total end as prev_share from w)
select ref_month, brand, sku_ref_key, product_name, position, gmv, units_sold, cancel_rate_pct,
  prev_share, case when prev_share < 50 then 'A' when prev_share < 80 then 'B'
                   when prev_share < 95 then 'C' when prev_share is not null then 'D' end as class
from s
"""

PRODUCT_CLASS_CARDS_SQL = """
with b as (select distinct brand_key as brand from shops where active),
p as (
  select 1 as mp, brand, cast(product_id as varchar) as product, sum(gmv) as gmv,
         sum(items_sold) as units
  from (select distinct * from product_daily
        where ref_date between date '2026-03-01' and date '2026-03-31')
  where brand in (from b) group by all
  union all
  select 2, brand, item_id, gross_revenue, units_sold from listing_snapshot where brand in (from b)
), s as (select *, brand as scope from p union all select *, 'ALL' from p),
w as (
  select *, 100.0 * coalesce(sum(gmv) over (partition by mp, scope order by gmv desc, brand, product
      rows between unbounded preceding and 1 preceding), 0)
    / sum(gmv) over (partition by mp, scope) as share
  from s where gmv > 0
), c as (
  select *, case when share < 50 then 'A' when share < 80 then 'B' when share < 95 then 'C'
                 else 'D' end as class from w
), t as (select mp, scope, sum(gmv) as gmv, sum(units) as units from c group by all),
x as (select mp, scope, count(*) as n from s where gmv is null or gmv <= 0 group by all),
g as (select mp, scope, class, count(*) as n, sum(gmv) as gmv from c group by all),
k as (select m.mp, scopes.scope, cl.class
      from (values (1), (2)) as m(mp), (from b union all select 'ALL') as scopes(scope),
           (values ('A'), ('B'), ('C'), ('D')) as cl(class))
select k.mp as marketplace_id, k.scope as brand, k.class, coalesce(g.n, 0) as products,
  coalesce(g.gmv, 0) as gmv, coalesce(100.0 * g.gmv / t.gmv, 0) as share_pct,
  coalesce(x.n, 0) as excluded_products,
  case when t.units > 0 then cast(t.gmv as double) / t.units end as avg_price
from k left join g on g.mp = k.mp and g.scope = k.scope and g.class = k.class
left join t on t.mp = k.mp and t.scope = k.scope left join x on x.mp = k.mp and x.scope = k.scope
"""

PRODUCT_DAY_FACT_SQL = """
with r as (
  select distinct * from product_daily where brand in (select brand_key from shops where active)
), n as (
  select * replace (case when not isnan(rating_avg) then rating_avg end as rating_avg,
                    case when not isnan(problem_rate) then problem_rate end as problem_rate) from r
), name as (
  select ref_date, brand, product_id, trim(product_name) as product_name from r
  qualify row_number() over (partition by ref_date, brand, product_id
                             order by loaded_at desc nulls last, product_name desc nulls last) = 1
)
select n.ref_date as date, n.brand, n.product_id, any_value(name.product_name), sum(gmv), sum(orders),
  sum(items_sold), sum(gmv_video), sum(gmv_live), sum(gmv_product_card), sum(page_views),
  sum(rating_avg * total_ratings)
    / nullif(sum(total_ratings) filter (where rating_avg is not null), 0),
  sum(problem_rate * orders) / nullif(sum(orders) filter (where problem_rate is not null), 0)
from n join name using (ref_date, brand, product_id) group by n.ref_date, n.brand, n.product_id
"""

TOP_PRODUCTS_MONTH_SQL = """
with r as (select distinct *, date_trunc('month', ref_date) as month from product_daily),
name as (
  select month, brand, product_id, trim(product_name) as product_name from r
  qualify row_number() over (partition by month, brand, product_id
    order by ref_date desc, loaded_at desc nulls last, product_name desc nulls last) = 1
), p as (select month, brand, product_id, sum(gmv) as gmv, sum(orders) as orders from r group by all),
k as (
  select *, row_number() over (partition by month, brand order by gmv desc nulls last, product_id)
    as rank, sum(gmv) over (partition by month, brand) as total from p
)
select cast(month as date), brand, rank, product_id, product_name, gmv, orders,
  100.0 * gmv / nullif(total, 0) as share_pct
from k join name using (month, brand, product_id) where rank <= 5
"""
