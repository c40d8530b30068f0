"""Executive summary rules: insights from the KPI queries, grouped, explained and queued.

An *insight* is one row: ``rule`` (what fired), ``subject`` (brand/channel, channel or source),
``severity`` ('high', 'medium', 'low'), ``magnitude`` (how strongly it fired, for ranking) and
``queue`` ('commercial' or 'data_confidence'). Every rule is a filter over a small KPI table
(brands × channels), so the whole summary is a union of small aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.exprs import change_pct, pct, ratio
from vitrine.plans import feeds as FD
from vitrine.plans import kpis as K
from vitrine.plans.period import MARCH_2026, Period
from vitrine.sources.tables import Tables

SEVERITY_RANK = {"high": 1, "medium": 2, "low": 3}


def _subject(brand: str, mp: str) -> Column:
    return F.concat_ws("/", F.col(brand), F.col(mp).cast("string"))


def insights(t: Tables, p: Period = MARCH_2026) -> DataFrame:
    """All executive insights of the period as one small long table."""
    from vitrine.plans import monitoring as M

    def shape(df: DataFrame, rule: Column, subject: Column, severity: Column,
              magnitude: Column, queue: str) -> DataFrame:
        return df.select(rule.alias("rule"), subject.alias("subject"), severity.alias("severity"),
                         magnitude.cast("double").alias("magnitude"), F.lit(queue).alias("queue"))

    f = K.period_totals(t, p)
    growth = K.growth_changes(f, p=p)
    parts = [
        shape(growth, F.concat(F.lit("brand_"), F.col("direction")), F.col("brand"),
              F.when(F.col("severity") == "high", "high").otherwise(
                  F.when(F.col("direction") == "fall", "medium").otherwise("low")),
              F.abs("change_pct"), "commercial"),
        shape(K.cancel_risks(f, p), F.lit("cancel_risk"), _subject("brand", "marketplace_id"),
              F.when(F.col("ratio") >= 2, "high").otherwise("medium"), F.col("ratio"),
              "commercial"),
        shape(signal_explanations(f, p).filter(F.col("signal") != "no_data"), F.col("signal"),
              _subject("brand", "marketplace_id"),
              F.when(F.col("signal").isin("high_cost", "high_shipping"), "medium")
              .otherwise("low"),
              F.coalesce(F.abs(change_pct("value", "reference")), F.lit(0.0)), "commercial"),
        shape(K.ads_alerts(t, p.end), F.col("alert"), _subject("brand", "marketplace_id"),
              F.when(F.col("alert") == "spend_no_sales", "high").otherwise("medium"),
              F.col("spend"), "commercial"),
        shape(M.measured_data_risks(t, p=p), F.col("risk"), F.col("subject"),
              F.when(F.col("risk") == "stale", "high").otherwise("medium"), F.col("magnitude"),
              "data_confidence"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _severity_rank(c: str = "severity") -> Column:
    m = F.create_map(*[F.lit(x) for kv in SEVERITY_RANK.items() for x in kv])
    return F.coalesce(F.try_element_at(m, F.col(c)), F.lit(9))


def insight_pulse(ins: DataFrame, k: int = 3) -> DataFrame:
    """Insights grouped by rule: count, worst severity and the representative subject (largest
    magnitude); rules ordered by severity, count and magnitude; the top ``k`` kept."""
    g = ins.groupBy("rule").agg(
        F.count(F.lit(1)).cast("long").alias("insights"),
        F.min(_severity_rank()).alias("_sev"),
        F.max_by("subject", F.struct("magnitude", "subject")).alias("representative"),
        F.max("magnitude").alias("magnitude"))
    sev_name = F.create_map(*[F.lit(x) for kv in SEVERITY_RANK.items() for x in kv[::-1]])
    ranked = g.orderBy("_sev", F.col("insights").desc(), F.col("magnitude").desc(), "rule").limit(k)
    w = Window.orderBy("_sev", F.col("insights").desc(), F.col("magnitude").desc(), "rule")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "rule", "insights",
                         "representative", "magnitude",
                         F.try_element_at(sev_name, F.col("_sev")).alias("severity"))


def attention_queues(t: Tables, ins: DataFrame, p: Period = MARCH_2026) -> DataFrame:
    """Commercial and data-confidence queues ordered by severity, plus a channel availability strip
    (queue 'availability': one row per channel, state 'available' or 'no_data')."""
    w = Window.partitionBy("queue").orderBy(_severity_rank(), F.col("magnitude").desc(), "rule",
                                            "subject")
    queued = ins.select("queue", F.row_number().over(w).cast("int").alias("position"), "rule",
                        "subject", F.col("severity").alias("state"))
    loads = FD.latest_daily_loads(t, p.start, p.end, columns=())
    per_channel = loads.groupBy("marketplace_id").agg(F.count("gmv").alias("n"))
    channels = t.spark.createDataFrame([(1,), (2,), (3,)], "marketplace_id INT")
    bazaar = K.period_totals(t, p).filter(K.in_period(p) & (F.col("marketplace_id") == 3)).agg(
        F.count("gmv").alias("n3"))
    strip = (channels.join(per_channel, "marketplace_id", "left")
             .join(bazaar.withColumn("marketplace_id", F.lit(3)), "marketplace_id", "left")
             .select(F.lit("availability").alias("queue"),
                     F.col("marketplace_id").cast("int").alias("position"), F.lit("channel_data")
                     .alias("rule"), F.col("marketplace_id").cast("string").alias("subject"),
                     F.when(F.coalesce(F.col("n"), F.col("n3"), F.lit(0)) > 0, "available")
                     .otherwise("no_data").alias("state")))
    return queued.unionByName(strip)


def signal_explanations(f: DataFrame, p: Period = MARCH_2026) -> DataFrame:
    """Each raised signal with the metric behind it, the channel reference it was compared with and
    whether that reference confirms it (a missing reference does not)."""
    rows = K._with_refs(f, p)
    sig = K.channel_signals(f, p)
    j = sig.join(rows, ["brand", "marketplace_id"])
    # Ads can be underused without any return on them; the brand's sales then make the case.
    no_return = (F.col("signal") == "underused_ads") & F.col("roas").isNull()
    metric = (F.when(no_return, F.lit("gmv"))
              .when(F.col("signal").isin("strong_roas", "underused_ads"), F.lit("roas"))
              .when(F.col("signal") == "high_cost", F.lit("cost_pct"))
              .when(F.col("signal") == "high_shipping", F.lit("shipping_pct"))
              .otherwise(F.lit("ads_gmv_pct")))
    value = (F.when(metric == "gmv", F.col("gmv").cast("double"))
             .when(metric == "roas", F.col("roas")).when(metric == "cost_pct", F.col("cost_pct"))
             .when(metric == "shipping_pct", F.col("shipping_pct"))
             .otherwise(F.col("ads_gmv_pct")))
    ref = (F.when(metric == "gmv", F.col("gmv_med")).when(metric == "roas", F.col("roas_med"))
           .when(metric == "cost_pct", F.col("cost_pct_p75"))
           .when(metric == "shipping_pct", F.col("shipping_pct_p75"))
           .otherwise(F.col("ads_gmv_pct_med")))
    sig_name = F.col("signal")
    confirmed = F.when(sig_name == "no_data", F.lit(True)).otherwise(value >= ref)
    confirmed = F.coalesce(confirmed & (ref.isNotNull() | (sig_name == "no_data")), F.lit(False))
    text = F.format_string("%s %s: %s %.2f vs reference %.2f", F.col("brand"),
                           F.col("signal"), metric, value, ref)
    return j.select("brand", "marketplace_id", "signal", metric.alias("metric"),
                    value.alias("value"), ref.alias("reference"), confirmed.alias("confirmed"),
                    F.when(sig_name == "no_data", F.format_string(
                        "%s no_data: no ads figures in the period", F.col("brand")))
                    .when(ref.isNull(), F.lit("no channel reference"))
                    .otherwise(text).alias("explanation"))


def volume_health(t: Tables, p: Period = MARCH_2026) -> DataFrame:
    """Operational volume metrics per channel with a reason whenever a metric is unavailable."""
    b = FD.latest_daily_loads(t, p.start, p.end, marketplaces=(1, 2), columns=(
        "delivered_orders", "canceled_orders", "returned_orders", "avg_delivery_hours", "visitors"))
    hours = F.when(~F.isnan("avg_delivery_hours"), F.col("avg_delivery_hours"))  # of days that have one
    metrics = {
        "orders": F.sum("orders"), "gmv": F.sum("gmv"), "delivered_orders": F.sum("delivered_orders"),
        "canceled_orders": F.sum("canceled_orders"), "returned_orders": F.sum("returned_orders"),
        "avg_delivery_hours": ratio(F.sum(hours * F.col("orders")),
                                    F.sum(F.when(hours.isNotNull(), F.col("orders")))),
        "visitors": F.sum(F.nullif(F.col("visitors"), F.lit(0))),
    }
    counts = {n: F.count(hours if n == "avg_delivery_hours" else n) for n in metrics}
    g = b.groupBy("marketplace_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[m.cast("double").alias(n) for n, m in metrics.items()],
        *[c.alias(f"_{n}_n") for n, c in counts.items()])
    channels = t.spark.createDataFrame([(1,), (2,)], "marketplace_id INT")
    j = channels.join(g, "marketplace_id", "left")
    long = j.select("marketplace_id", "_rows", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value"), F.col(f"_{n}_n").alias("n"))
        for n in metrics])).alias("m")).select("marketplace_id", "_rows", "m.*")
    reason = (F.when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, F.lit("no rows in period"))
              .when(F.col("n") == 0, F.lit("metric not reported by the source"))
              .when(F.col("value").isNull(), F.lit("denominator is zero")))
    return long.select("marketplace_id", "metric", "value", reason.isNull().alias("available"),
                       reason.alias("reason"))


def current_goals(goals: DataFrame, metric: str = "gmv") -> DataFrame:
    """(brand, ref_month, marketplace_id, goal) of one metric: the newest version of each goal, the
    higher goal_id where two are equally new. Withdrawn goals (null) are left out."""
    newest = F.max_by("target_value", F.struct("updated_at", "goal_id")).alias("goal")
    return (goals.filter(F.col("metric_name") == metric)
            .groupBy("brand", "ref_month", "marketplace_id").agg(newest).filter("goal is not null"))


def goal_attainment(f: DataFrame, goals: DataFrame, month: dt.date = dt.date(2026, 6, 1),
                    as_of: dt.date = dt.date(2026, 6, 30),
                    channels: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """GMV goal attainment per brand and in total for one month over the chosen channels, with a
    run-rate projection to month end. ``goals`` are as in ``current_goals``; goals and GMV count for
    the same channels, those of a brand that have a goal. Brands without a goal drop out."""
    import calendar
    days_in = calendar.monthrange(month.year, month.month)[1]
    end = min(as_of, month.replace(day=days_in))
    elapsed = (end - month).days + 1
    chosen = F.col("marketplace_id").isin(*channels)
    key = ["brand", "marketplace_id"]
    sold = (f.filter(F.col("date").between(F.lit(month), F.lit(end)) & chosen)
            .groupBy(*key).agg(F.sum("gmv").alias("gmv")))
    goal = goals.filter((F.col("ref_month") == F.lit(month)) & chosen).select(*key, "goal")
    per_brand = (goal.join(sold, key, "left").groupBy("brand")
                 .agg(F.coalesce(F.sum("gmv"), F.lit(0)).alias("gmv"),
                      F.sum("goal").alias("goal_gmv")))
    total = per_brand.agg(F.sum("gmv").alias("gmv"), F.sum("goal_gmv").alias("goal_gmv")) \
        .withColumn("brand", F.lit(K.TOTAL))
    u = per_brand.unionByName(total)
    projection = F.col("gmv").cast("double") / F.lit(elapsed) * F.lit(days_in)
    return u.select(
        "brand", F.lit(month).alias("month"), F.col("gmv").cast("decimal(28,2)"),
        F.col("goal_gmv").cast("decimal(28,2)"), pct("gmv", "goal_gmv").alias("attainment_pct"),
        F.lit(elapsed).alias("days_elapsed"), F.lit(days_in).alias("days_in_month"),
        projection.alias("projected_gmv"), pct(projection, "goal_gmv").alias("projected_pct"))
