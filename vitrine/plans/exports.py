"""Channel-3 spreadsheet exports: manifest, landing, typing and file-level audits.

Exports arrive as files (orders, shop statistics, ads reports). The manifest has one row per upload;
the raw row tables hold every exported row as text. The same file is sometimes uploaded again: an
upload is a *repeat* when an earlier upload (by upload time, then file id) has the same content hash
and sheet name (a null sheet equals a null sheet). Repeats are skipped by every typed table.

Typing turns text into typed snapshots with the rules of :mod:`vitrine.functions.parse`; a row that
breaks any rule goes to quarantine with the names of the rules it breaks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import parse as P
from vitrine.functions.exprs import count_if
from vitrine.functions.lookups import PII_DIRECT_HEADERS, PII_INDIRECT_HEADERS
from vitrine.operators.intervals import count_overlaps
from vitrine.sources.tables import ROW_TABLE_OF_TYPE, Tables

ORDER_MONEY_OPTIONAL = ("order_amount", "buyer_paid_shipping", "estimated_shipping",
                        "reverse_shipping", "commission_fee_net", "service_fee_net")
ORDER_RULES = ("order_id_missing", "status_missing", "created_invalid", "quantity_invalid",
               "subtotal_invalid", "money_invalid", "product_missing")
TYPED_ORDER_COLUMNS = (
    "file_id", "source_row_number", "brand", "order_id", "order_status", "return_status",
    "order_created_at", "quantity", "product_subtotal", "order_amount", "buyer_paid_shipping",
    "estimated_shipping", "reverse_shipping", "commission_fee_net", "service_fee_net", "sku_ref",
    "product_name", "variation_name", "delivery_state")


# ----------------------------------------------------------------------------- manifest


def manifest_with_repeats(files: DataFrame) -> DataFrame:
    """Manifest rows with ``is_new``: false when an earlier upload has the same hash and sheet."""
    w = Window.partitionBy("file_sha256", "sheet_name").orderBy("uploaded_at", "file_id")
    return files.withColumn("is_new", F.row_number().over(w) == 1)


def new_file_ids(t: Tables, source_type: str | None = None) -> DataFrame:
    m = manifest_with_repeats(t.export_files).filter("is_new")
    if source_type is not None:
        m = m.filter(F.col("source_type") == source_type)
    return m.select("file_id")


def rows_per_file(t: Tables) -> DataFrame:
    """Raw row counts per (file_id, table type) over the three raw row tables."""
    parts = [t.read(table).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
             .withColumn("row_type", F.lit(kind)) for kind, table in ROW_TABLE_OF_TYPE.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_export_files(t: Tables) -> DataFrame:
    """Per upload: whether it is new and how many raw rows it lands (0 for repeats)."""
    m = manifest_with_repeats(t.export_files)
    counts = rows_per_file(t)
    j = m.join(counts, (m.file_id == counts.file_id) & (m.source_type == counts.row_type), "left")
    return j.select(
        m.file_id, m.brand, m.source_type, m.is_new,
        F.when(m.is_new, F.coalesce(counts.rows, F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("landed_rows"),
        m.source_row_count.alias("declared_rows"))


def land_exports_job(t: Tables, landing_root: str) -> dict[str, int]:
    """Land new uploads idempotently into ``landing_root``.

    Appends manifest rows and raw rows (with a row hash) of uploads whose (hash, sheet) is not yet in
    the landed manifest. Each run writes its rows to a folder of its own, and the manifest, written
    last, names the run: rows of a run that stopped half-way belong to no landed file, and
    ``landed_rows`` leaves them out. Returns the number of manifest and raw rows appended."""
    from vitrine.functions.hashing import row_sha256
    from vitrine.operators.publish import path_exists

    spark = t.spark
    manifest_path = f"{landing_root}/manifest"
    first = manifest_with_repeats(t.export_files).filter("is_new").drop("is_new")
    if path_exists(spark, manifest_path):
        landed = spark.read.parquet(manifest_path).select("file_sha256", "sheet_name")
        cond = ((first.file_sha256 == landed.file_sha256)
                & first.sheet_name.eqNullSafe(landed.sheet_name))
        first = first.join(landed, cond, "left_anti")
    first = first.cache()
    run = uuid.uuid4().hex
    counts = {"manifest": first.count()}
    for kind, table in ROW_TABLE_OF_TYPE.items():
        rows = t.read(table)
        ids = first.filter(F.col("source_type") == kind).select("file_id")
        new_rows = rows.join(ids, "file_id", "left_semi")
        hashed = new_rows.withColumn(
            "row_sha256", row_sha256(new_rows, exclude=("file_id", "source_row_number")))
        counts[table] = hashed.count()
        hashed.write.parquet(f"{landing_root}/{table}/run={run}")
    # The manifest goes last: a file counts as landed only once its rows are in.
    first.withColumn("run", F.lit(run)).write.mode("append").parquet(manifest_path)
    first.unpersist()
    return counts


def landed_rows(spark: SparkSession, landing_root: str, table: str) -> DataFrame:
    """The landed rows of one raw table: those of the runs that the manifest names."""
    runs = spark.read.parquet(f"{landing_root}/manifest").select("run").distinct()
    return _with_run(spark, f"{landing_root}/{table}").join(runs, "run", "left_semi").drop("run")


def _with_run(spark: SparkSession, path: str) -> DataFrame:
    """A table of run folders, with the run as text (an all-digit name would read as a number)."""
    rows = spark.read.parquet(path)
    run = F.regexp_extract(F.col("_metadata.file_path"), "/run=([0-9a-f]+)/", 1)
    return rows.select(*[c for c in rows.columns if c != "run"], run.alias("run"))


# ----------------------------------------------------------------------------- typing: orders


ORDER_TEXT_FIELDS = ("order_id", "order_status", "return_status", "order_created", "quantity",
                     "product_subtotal", *ORDER_MONEY_OPTIONAL, "sku_ref", "product_name",
                     "variation_name", "delivery_state")


def order_lines_checked(t: Tables, include_repeats: bool = False,
                        keep_personal: bool = False) -> DataFrame:
    """Every raw order line with typed values and the list of rules it breaks (``rules``).

    Each text field is cleaned once in a first projection and typed once in a second; the list of rules
    then reads the typed columns, so no field is matched and converted again for it."""
    lines = t.order_export_lines
    if not include_repeats:
        lines = lines.join(new_file_ids(t), "file_id", "left_semi")
    personal = ["buyer_username"] if keep_personal else []
    cleaned = lines.select("file_id", "source_row_number", "brand",
                           *[P.clean_text(c).alias(f"_{c}") for c in (*ORDER_TEXT_FIELDS,
                                                                       *personal)])

    def c(name: str) -> P.Clean:
        return P.Clean(f"_{name}")

    created, _ = P.ts_iso_minute(c("order_created"))
    qty, _ = P.whole_number(c("quantity"))
    subtotal, _ = P.money_br(c("product_subtotal"))
    money = {m: P.money_br(c(m)) for m in ORDER_MONEY_OPTIONAL}
    cols: list[Column] = [
        F.col("file_id"), F.col("source_row_number"), F.col("brand"),
        F.col("_order_id").alias("order_id"), F.col("_order_status").alias("order_status"),
        F.col("_return_status").alias("return_status"),
        created.alias("order_created_at"), qty.alias("quantity"),
        subtotal.alias("product_subtotal"),
        *[v.alias(m) for m, (v, _) in money.items()],
        F.col("_sku_ref").alias("sku_ref"), F.col("_product_name").alias("product_name"),
        F.col("_variation_name").alias("variation_name"),
        F.col("_delivery_state").alias("delivery_state"),
    ]
    if keep_personal:
        cols.append(F.col("_buyer_username").alias("buyer_username"))
    # Money that is there as text but has no value is invalid.
    money_invalid = F.greatest(*[F.col(f"_{m}").isNotNull() & F.col(m).isNull() for m in money])
    broken = {"order_id_missing": F.col("order_id").isNull(),
              "status_missing": F.col("order_status").isNull(),
              "created_invalid": F.col("order_created_at").isNull(),
              "quantity_invalid": F.col("quantity").isNull(),
              "subtotal_invalid": F.col("product_subtotal").isNull(),
              "money_invalid": money_invalid,
              "product_missing": F.col("product_name").isNull()}
    # Most lines break no rule, and for them no list is put together.
    rules = F.when(F.greatest(*broken.values()), F.array_compact(F.array(
        *[F.when(bad, F.lit(name)) for name, bad in broken.items()]))).otherwise(
        F.array().cast("array<string>"))
    texts = [F.col(f"_{m}") for m in money]
    return (cleaned.select(*cols, *texts).withColumn("rules", rules)
            .drop(*[f"_{m}" for m in money]))


def repeated_row_keys(t: Tables) -> DataFrame:
    """The (file_id, source_row_number) that occur more than once in new files. They are stored, so that
    joins know their true size: as long as they are few, the wide lines stay where they are read."""
    def keys() -> DataFrame:
        return (t.order_export_lines.join(new_file_ids(t), "file_id", "left_semi")
                .groupBy("file_id", "source_row_number").count()
                .filter(F.col("count") > 1).select("file_id", "source_row_number"))
    return t.snapshot("repeated_row_keys", keys)


def new_order_lines_checked(t: Tables, keep_personal: bool = False) -> DataFrame:
    """Order lines of non-repeat files with typed values and the ``rules`` they break, among them that
    a line's (file_id, source_row_number) must occur once."""
    repeated = repeated_row_keys(t).withColumn("_repeated", F.lit(True))
    return (order_lines_checked(t, keep_personal=keep_personal)
            .join(repeated, ["file_id", "source_row_number"], "left")
            .withColumn("rules", F.when(F.col("_repeated").isNotNull(),
                                        F.array_append(F.col("rules"), F.lit("duplicate_row_key")))
                        .otherwise(F.col("rules"))).drop("_repeated"))


def order_lines_split(t: Tables, keep_personal: bool = False) -> tuple[DataFrame, DataFrame]:
    """(accepted typed lines, quarantine) of non-repeat files.

    A line is accepted when it breaks no rule; the quarantine keeps the line's key, brand, created time
    (when valid) and its rules."""
    checked = new_order_lines_checked(t, keep_personal)
    ok = F.size("rules") == 0
    accepted = checked.filter(ok).drop("rules")
    quarantine = checked.filter(~ok).select("file_id", "source_row_number", "brand",
                                            "order_created_at", "rules")
    return accepted, quarantine


def typed_order_lines(t: Tables, keep_personal: bool = False) -> DataFrame:
    """Accepted typed order lines (a session snapshot: many jobs start from them). With
    ``keep_personal`` they carry the buyer, for counting distinct ones, and are never stored."""
    if keep_personal:
        return order_lines_split(t, keep_personal=True)[0].select(*TYPED_ORDER_COLUMNS,
                                                                  "buyer_username")
    return t.snapshot("typed_order_lines",
                      lambda: order_lines_split(t)[0].select(*TYPED_ORDER_COLUMNS))


def raw_rule_counts(t: Tables) -> DataFrame:
    """Lines breaking each typing rule, and lines breaking any, over all raw lines in one pass."""
    checked = order_lines_checked(t, include_repeats=True)
    aggs = [count_if(F.array_contains("rules", r)).alias(r) for r in ORDER_RULES]
    aggs.append(count_if(F.size("rules") > 0).alias("any"))
    wide = checked.agg(*aggs)
    names = list(ORDER_RULES) + ["any"]
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"),
                                           F.col(n).cast("long").alias("broken_rows"))
                                  for n in names]))
    return wide.select(stacked.alias("r")).select("r.rule", "r.broken_rows")


def typed_preview(t: Tables) -> DataFrame:
    """Typed order lines by brand and month: raw, accepted and rejected rows, sums and date range."""
    ok = F.size("rules") == 0
    return new_order_lines_checked(t).groupBy(
        "brand", F.trunc("order_created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        count_if(ok).cast("long").alias("accepted"),
        count_if(~ok).cast("long").alias("rejected"),
        F.sum(F.when(ok, F.col("product_subtotal"))).cast("decimal(24,2)").alias("subtotal_sum"),
        F.min(F.when(ok, F.col("order_created_at"))).alias("min_created"),
        F.max(F.when(ok, F.col("order_created_at"))).alias("max_created"))


# ----------------------------------------------------------------------------- typing: shop stats

STATS_MONEY = ("sales", "sales_before_discounts", "sales_per_order", "cancelled_sales",
               "refunded_sales")
STATS_COUNTS = ("orders", "product_clicks", "visitors", "cancelled_orders", "refunded_orders",
                "buyers", "new_buyers", "existing_buyers")
STATS_PERCENT = ("conversion_rate", "repeat_rate")


def shop_stats_checked(t: Tables) -> DataFrame:
    rows = t.shop_stats_rows.join(new_file_ids(t), "file_id", "left_semi")
    kind = P.label_kind("period_label")
    p0, p1, range_bad = P.range_br("period_label")
    day, day_bad = P.date_br("period_label")
    hday, hour, hour_bad = P.hour_br("period_label")
    label_bad = (kind.isNull()
                 | ((kind == "period_total") & range_bad)
                 | ((kind == "daily") & day_bad)
                 | ((kind == "hourly") & hour_bad))
    money = {c: P.money_br(c) for c in STATS_MONEY}
    counts = {c: P.count_br(c) for c in STATS_COUNTS}
    pcts = {c: P.percent(c) for c in STATS_PERCENT}
    number_bad = F.greatest(*[b for _, b in [*money.values(), *counts.values(), *pcts.values()]])
    invalid = F.coalesce(label_bad, F.lit(True)) | number_bad
    return rows.select(
        "file_id", "source_row_number", "brand", kind.alias("row_type"),
        F.when(kind == "daily", day).when(kind == "hourly", hday).alias("stat_date"),
        F.when(kind == "hourly", hour).alias("stat_hour"),
        F.when(kind == "period_total", p0).alias("period_start"),
        F.when(kind == "period_total", p1).alias("period_end"),
        money["sales"][0].alias("sales"), money["cancelled_sales"][0].alias("cancelled_sales"),
        money["refunded_sales"][0].alias("refunded_sales"),
        counts["orders"][0].alias("orders"), counts["visitors"][0].alias("visitors"),
        counts["buyers"][0].alias("buyers"), counts["new_buyers"][0].alias("new_buyers"),
        pcts["conversion_rate"][0].alias("conversion_rate_pct"),
        invalid.alias("_invalid"))


def typed_shop_stats(t: Tables) -> DataFrame:
    return shop_stats_checked(t).filter(~F.col("_invalid")).drop("_invalid")


def shop_stats_quarantine(t: Tables) -> DataFrame:
    return (shop_stats_checked(t).filter(F.col("_invalid"))
            .select("file_id", "source_row_number", "brand"))


# ----------------------------------------------------------------------------- ads


def report_period(lines: Column) -> dict[str, Column]:
    """Period of a report from the lines above its header: the first line that starts with 'Período,'
    holds two dates. ``status`` says why there is none; the dates are null then."""
    line = F.try_element_at(F.filter(lines, lambda x: F.trim(F.substring_index(x, ",", 1)) == "Período"),
                            F.lit(1))
    value = F.trim(F.substr(line, F.instr(line, ",") + 1))
    pat = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) *- *([0-9]{2})/([0-9]{2})/([0-9]{4})$"

    def g(i: int) -> Column:
        return F.regexp_extract(value, pat, i).try_cast("int")

    d0 = P.date_from_parts(g(3), g(2), g(1))
    d1 = P.date_from_parts(g(6), g(5), g(4))
    status = (F.when(line.isNull(), F.lit("missing"))
              .when(~value.rlike(pat), F.lit("bad_format"))
              .when(d0.isNull() | d1.isNull(), F.lit("bad_date"))
              .when(d0 > d1, F.lit("reversed")).otherwise(F.lit("ok")))
    ok = status == "ok"
    return {"period_start": F.when(ok, d0), "period_end": F.when(ok, d1),
            "days": F.when(ok, F.datediff(d1, d0) + 1).cast("int"), "status": status}


def ads_report_period(t: Tables) -> DataFrame:
    """Report period of each ads file, read from the metadata lines above its header."""
    return (t.export_files.filter(F.col("source_type") == "ads")
            .select("file_id", "brand", *[c.alias(name) for name, c in report_period(F.col("meta_lines")).items()]))


def ads_checked(t: Tables) -> DataFrame:
    periods = ads_report_period(t).filter(F.col("status") == "ok").select(
        "file_id", F.col("period_start").alias("report_period_start"),
        F.col("period_end").alias("report_period_end"))
    rows = (t.ads_rows.join(new_file_ids(t), "file_id", "left_semi")
            .join(periods, "file_id"))
    imp, imp_bad = P.whole_number("impressions", "bigint")
    clk, clk_bad = P.whole_number("clicks", "bigint")
    conv, conv_bad = P.whole_number("conversions")
    items, items_bad = P.whole_number("items_sold")
    gmv, gmv_bad = P.money_br("gmv")
    expense, expense_bad = P.money_br("expense")
    started, started_bad = P.ts_br_seconds("started_at")
    ended, ended_bad = P.ts_br_seconds("ended_at")
    name = P.clean_text("ad_name")
    status = P.clean_text("ad_status")
    invalid = (imp.isNull() | clk.isNull() | conv_bad | items_bad | gmv_bad | expense_bad
               | started.isNull() | ended_bad | name.isNull() | status.isNull()
               | F.col("ad_seq").isNull())
    return rows.select(
        "file_id", "source_row_number", "brand", "report_period_start", "report_period_end",
        "ad_seq", name.alias("ad_name"), status.alias("ad_status"),
        started.alias("started_at"), ended.alias("ended_at"),
        imp.alias("impressions"), clk.alias("clicks"), conv.alias("conversions"),
        items.alias("items_sold"), gmv.alias("gmv"), expense.alias("expense"),
        invalid.alias("_invalid"))


def typed_ads_rows(t: Tables) -> DataFrame:
    return ads_checked(t).filter(~F.col("_invalid")).drop("_invalid")


# ----------------------------------------------------------------------------- file audits


def export_file_audit(t: Tables) -> DataFrame:
    """Duplicate uploads, header form per type and overlapping export periods per file."""
    f = t.export_files
    dup = F.count(F.lit(1)).over(Window.partitionBy("file_sha256"))
    forms = (f.select("source_type", "headers").distinct()
             .withColumn("header_variant",
                         F.dense_rank().over(Window.partitionBy("source_type").orderBy("headers"))))
    dates = F.regexp_extract("file_name", r"([0-9]{8})[_-]([0-9]{8})", 0)
    p0 = F.when(dates != "", F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})[_-]([0-9]{8})",
                                                            1), "yyyyMMdd"))
    p1 = F.when(dates != "", F.try_to_date(F.regexp_extract("file_name", r"([0-9]{8})[_-]([0-9]{8})",
                                                            2), "yyyyMMdd"))
    base = (f.select("file_id", "brand", "source_type", "headers", dup.alias("dup_count"),
                     p0.alias("period_start"), p1.alias("period_end")))
    with_forms = base.join(forms, ["source_type", "headers"])
    with_overlaps = count_overlaps(with_forms, ["brand", "source_type"], "file_id",
                                   "period_start", "period_end")
    return with_overlaps.select("file_id", F.col("dup_count").cast("long"),
                                F.col("header_variant").cast("int"),
                                "period_start", "period_end", "overlaps")


def raw_structural_checks(t: Tables) -> DataFrame:
    """Repeated (file, row) keys per raw table and header drift against each type's common form."""
    dups = None
    for kind, table in ROW_TABLE_OF_TYPE.items():
        d = (t.read(table).groupBy("file_id", "source_row_number").count()
             .filter(F.col("count") > 1).groupBy("file_id")
             .agg(F.count(F.lit(1)).cast("long").alias("count"))
             .select(F.lit(kind).alias("source_type"), "file_id",
                     F.lit("duplicate_row_key").alias("check"), "count"))
        dups = d if dups is None else dups.unionByName(d)
    f = t.export_files
    forms = f.groupBy("source_type", "headers").agg(F.count(F.lit(1)).alias("n"))
    ref = (forms.withColumn("_rn", F.row_number().over(
        Window.partitionBy("source_type").orderBy(F.col("n").desc(), F.col("headers").asc())))
        .filter("_rn = 1").select("source_type", F.col("headers").alias("ref_headers")))
    differing = F.size(F.filter(F.zip_with("headers", "ref_headers",
                                           lambda x, y: ~x.eqNullSafe(y)), lambda b: b))
    drift = (f.join(ref, "source_type")
             .select("source_type", "file_id", F.lit("schema_drift").alias("check"),
                     differing.cast("long").alias("count"))
             .filter(F.col("count") > 0))
    return dups.unionByName(drift)


def manifest_reconciliation(t: Tables) -> DataFrame:
    """Declared versus landed rows per file, with orphans, childless files and misplaced rows."""
    m = t.export_files.select("file_id", "source_type", "source_row_count")
    counts = rows_per_file(t)
    ids = m.select("file_id").unionByName(counts.select("file_id")).distinct()
    j = (ids.join(m, "file_id", "left")
         .join(counts, "file_id", "left"))
    agg = j.groupBy("file_id").agg(
        F.first("source_type", ignorenulls=True).alias("source_type"),
        F.first("source_row_count", ignorenulls=True).alias("declared"),
        F.max(F.col("source_type").isNotNull()).alias("in_manifest"),
        F.sum(F.when(F.col("row_type") == F.col("source_type"), F.col("rows"))).alias("landed_own"),
        F.sum(F.when(F.col("row_type") != F.col("source_type"), F.col("rows"))).alias("wrong"),
        F.sum("rows").alias("all_rows"))
    landed = F.coalesce(F.col("landed_own"), F.lit(0)).cast("long")
    wrong = F.coalesce(F.col("wrong"), F.lit(0)).cast("long")
    in_manifest = F.coalesce(F.col("in_manifest"), F.lit(False))
    status = (F.when(~in_manifest, F.lit("orphan"))
              .when(F.col("all_rows").isNull(), F.lit("childless"))
              .when(wrong > 0, F.lit("wrong_type"))
              .when(landed != F.col("declared"), F.lit("count_mismatch"))
              .otherwise(F.lit("ok")))
    return agg.select(
        "file_id", F.col("declared").cast("int"),
        F.when(in_manifest, landed).otherwise(F.coalesce(F.col("all_rows"), F.lit(0)).cast("long"))
        .alias("landed"),
        F.when(in_manifest, wrong).otherwise(F.lit(0).cast("long")).alias("wrong_type"),
        status.alias("status"))


def pii_header_catalog(t: Tables) -> DataFrame:
    """Distinct export headers with their personal-data class and the files that carry them."""
    h = (t.export_files.select("file_id", F.explode("headers").alias("h"))
         .select("file_id", F.trim("h").alias("header")).distinct())
    cls = (F.when(F.col("header").isin(*PII_DIRECT_HEADERS), F.lit("direct"))
           .when(F.col("header").isin(*PII_INDIRECT_HEADERS), F.lit("indirect"))
           .otherwise(F.lit("none")))
    return h.groupBy("header").agg(F.count(F.lit(1)).cast("long").alias("files")).select(
        "header", cls.alias("class"), "files")


def batch_window(t: Tables, brand: str = "aurel", uploaded_from: str = "2026-03-01T00:00:00Z",
                 uploaded_to: str = "2026-04-01T00:00:00Z", max_days: int = 180) -> DataFrame:
    """Order-date window covered by one brand's batch of order files (uploads in a UTC range)."""
    files = (t.export_files.filter((F.col("source_type") == "orders") & (F.col("brand") == brand)
                                   & (F.col("uploaded_at") >= F.lit(uploaded_from).cast("timestamp"))
                                   & (F.col("uploaded_at") < F.lit(uploaded_to).cast("timestamp")))
             .select("file_id"))
    created, _ = P.ts_iso_minute("order_created")
    per_file = (t.order_export_lines.join(files, "file_id", "left_semi")
                .select("file_id", F.to_date(created).alias("d"))
                .groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"),
                                        count_if(F.col("d").isNull()).alias("null_dates"),
                                        F.min("d").alias("d0"), F.max("d").alias("d1")))
    j = files.join(per_file, "file_id", "left").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").alias("lines"),
        F.sum("null_dates").alias("null_dates"), F.min("d0").alias("d0"), F.max("d1").alias("d1"))
    days = (F.datediff("d1", "d0") + 1).cast("int")
    status = (F.when(F.col("files") == 0, F.lit("no_files"))
              .when(F.coalesce(F.col("lines"), F.lit(0)) == 0, F.lit("empty"))
              .when(F.col("null_dates") > 0, F.lit("null_dates"))
              .when(days > max_days, F.lit("too_wide")).otherwise(F.lit("ok")))
    return j.select(F.lit(brand).alias("brand"), F.col("files").cast("long"),
                    F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(F.col("null_dates"), F.lit(0)).cast("long").alias("null_dates"),
                    "d0", "d1", days.alias("days"), status.alias("status"))


# DuckDB statement of the raw rule counts (order_export_lines as a view); a test compares it with
# raw_rule_counts, which checks the typing rules against an independent implementation.
RAW_RULE_COUNTS_SQL = r"""
with l as (
  select
    case when trim(order_id) in ('', '-') then null else trim(order_id) end as oid,
    case when trim(order_status) in ('', '-') then null else trim(order_status) end as st,
    case when trim(order_created) in ('', '-') then null else trim(order_created) end as cr,
    case when trim(quantity) in ('', '-') then null else trim(quantity) end as q,
    case when trim(product_subtotal) in ('', '-') then null else trim(product_subtotal) end as sub,
    case when trim(product_name) in ('', '-') then null else trim(product_name) end as pn,
    [order_amount, buyer_paid_shipping, estimated_shipping, reverse_shipping,
     commission_fee_net, service_fee_net] as money
  from order_export_lines
), r as (
  select
    oid is null as order_id_missing,
    st is null as status_missing,
    (cr is null or not regexp_matches(cr, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
       or try_strptime(cr, '%Y-%m-%d %H:%M') is null) as created_invalid,
    (q is null or not regexp_matches(q, '^[0-9]+$') or try_cast(q as integer) is null)
      as quantity_invalid,
    (sub is null or not regexp_matches(sub, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))
      as subtotal_invalid,
    len(list_filter(money, lambda m: trim(m) not in ('', '-')
        and not regexp_matches(trim(m), '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$'))) > 0
      as money_invalid,
    pn is null as product_missing
  from l
)
select 'order_id_missing' as rule, count(*) filter (where order_id_missing) as broken_rows from r
union all select 'status_missing', count(*) filter (where status_missing) from r
union all select 'created_invalid', count(*) filter (where created_invalid) from r
union all select 'quantity_invalid', count(*) filter (where quantity_invalid) from r
union all select 'subtotal_invalid', count(*) filter (where subtotal_invalid) from r
union all select 'money_invalid', count(*) filter (where money_invalid) from r
union all select 'product_missing', count(*) filter (where product_missing) from r
union all select 'any', count(*) filter (where order_id_missing or status_missing or created_invalid
  or quantity_invalid or subtotal_invalid or money_invalid or product_missing) from r
"""


# ----------------------------------------------------------------------------- typed snapshot writes


class PostLoadCheckFailed(RuntimeError):
    pass


def _files_to_type(t: Tables, done_path: str) -> DataFrame:
    """First uploads whose content no completed run has typed, under whatever file id."""
    from vitrine.operators.publish import path_exists
    content = ["file_sha256", F.coalesce("sheet_name", F.lit("")).alias("sheet")]
    files = t.export_files.select("file_id", "source_type", *content)
    waiting = files.join(new_file_ids(t), "file_id", "left_semi")
    if path_exists(t.spark, done_path):
        done = files.join(t.spark.read.parquet(done_path), "file_id", "left_semi")
        waiting = waiting.join(done, ["file_sha256", "sheet"], "left_anti")
    return waiting.select("file_id", "source_type")


def write_typed_lines_job(t: Tables, target_root: str) -> dict[str, int]:
    """Append the typed order lines and quarantine of files not typed yet. Only those files are read.

    Each run writes to folders of its own. Before it is entered in ``typed_runs`` with its files,
    every accepted line must have exactly one typed row, equal to it. A run that stops earlier leaves
    no file marked as done, and the next one types the files again. Personal columns (buyer username,
    city) never reach the typed table."""
    spark, done_path, run = t.spark, f"{target_root}/typed_runs", uuid.uuid4().hex
    typed_path = f"{target_root}/typed_order_lines/run={run}"
    quarantine_path = f"{target_root}/quarantine/run={run}"
    waiting = _files_to_type(t, done_path)
    first, last = waiting.agg(F.min("file_id"), F.max("file_id")).first()
    if first is None:
        return {"typed": 0}
    # The range lets the scan skip what lies before the new files; the join then picks exactly them.
    lines = t.order_export_lines.filter(F.col("file_id").between(first, last))
    accepted, refused = order_lines_split(t.derive(
        order_export_lines=lines.join(waiting, "file_id", "left_semi")))
    accepted = accepted.select(*TYPED_ORDER_COLUMNS)
    accepted.write.parquet(typed_path)
    refused.write.parquet(quarantine_path)

    written = spark.read.schema(accepted.schema).parquet(typed_path)
    key = ["file_id", "source_row_number"]
    repeated = (written.groupBy(*key).count().withColumnRenamed("count", "n")
                .join(accepted.groupBy(*key).count(), key, "full")
                .filter(~F.col("n").eqNullSafe(F.col("count"))).count())
    missing = accepted.subtract(written).count()
    if repeated or missing:
        raise PostLoadCheckFailed(f"{repeated} keys not typed as often as accepted, "
                                  f"{missing} lines missing")
    # An order file without lines stays open, as its lines may land after its manifest entry.
    files = (written.select("file_id")
             .union(spark.read.schema(refused.schema).parquet(quarantine_path).select("file_id"))
             .union(waiting.filter("source_type <> 'orders'").select("file_id")).distinct())
    files.withColumn("run", F.lit(run)).write.mode("append").parquet(done_path)
    return {"typed": written.count()}


def stored_typed_lines(spark: SparkSession, target_root: str) -> DataFrame:
    """The typed order lines of all completed runs."""
    runs = spark.read.parquet(f"{target_root}/typed_runs").select("run").distinct()
    return (_with_run(spark, f"{target_root}/typed_order_lines").join(runs, "run", "left_semi")
            .drop("run"))


def ads_quarantine(t: Tables) -> DataFrame:
    return ads_checked(t).filter(F.col("_invalid")).select("file_id", "source_row_number", "brand")


def write_typed_exports_job(t: Tables, target_root: str) -> dict[str, str]:
    """Write the typed shop statistics and ads rows, each with its quarantine, as new versions."""
    from vitrine.operators.publish import VersionedTable
    spark = t.spark
    written = {}
    for name, rows, bad in (("typed_shop_stats", typed_shop_stats(t), shop_stats_quarantine(t)),
                            ("typed_ads_rows", typed_ads_rows(t), ads_quarantine(t))):
        written[name] = VersionedTable(spark, f"{target_root}/{name}").publish(rows)
        written[f"{name}_quarantine"] = VersionedTable(
            spark, f"{target_root}/{name}_quarantine").publish(bad)
    return written


# DuckDB statements of file audits (tables as views). The export-file audit counts overlapping
# periods pairwise — a brute-force statement of what the sweep in count_overlaps computes.
EXPORT_FILE_AUDIT_SQL = r"""
with f as (
  select *, count(*) over (partition by file_sha256) as dup_count,
    regexp_extract(file_name, '([0-9]{8})[_-]([0-9]{8})', 1) as s0,
    regexp_extract(file_name, '([0-9]{8})[_-]([0-9]{8})', 2) as s1
  from export_files
), forms as (
  select source_type, headers,
         dense_rank() over (partition by source_type order by headers) as header_variant
  from (select distinct source_type, headers from export_files)
), p as (
  select f.*, forms.header_variant,
    case when s0 <> '' then cast(try_strptime(s0, '%Y%m%d') as date) end as period_start,
    case when s1 <> '' then cast(try_strptime(s1, '%Y%m%d') as date) end as period_end
  from f join forms on forms.source_type = f.source_type and forms.headers = f.headers
)
select a.file_id, a.dup_count, a.header_variant, a.period_start, a.period_end,
  case when a.period_start is null or a.period_end is null then null
       else (select count(*) from p b
             where b.brand = a.brand and b.source_type = a.source_type and b.file_id <> a.file_id
               and b.period_start is not null and b.period_end is not null
               and b.period_start <= a.period_end and b.period_end >= a.period_start) end
    as overlaps
from p a
"""

LAND_EXPORT_FILES_SQL = """
with m as (
  select *, row_number() over (partition by file_sha256, sheet_name
                               order by uploaded_at, file_id) = 1 as is_new
  from export_files
), rows as (
  select file_id, 'orders' as kind, count(*) as n from order_export_lines group by file_id
  union all select file_id, 'shop_stats', count(*) from shop_stats_rows group by file_id
  union all select file_id, 'ads', count(*) from ads_rows group by file_id
)
select m.file_id, m.brand, m.source_type, m.is_new,
  case when m.is_new then coalesce(r.n, 0) else 0 end as landed_rows,
  m.source_row_count as declared_rows
from m left join rows r on r.file_id = m.file_id and r.kind = m.source_type
"""

PII_HEADER_CATALOG_SQL = """
with h as (select distinct file_id, trim(unnest(headers)) as header from export_files)
select header,
  case when header = 'Usuario comprador' then 'direct'
       when header in ('Cidade de entrega', 'Estado de entrega') then 'indirect'
       else 'none' end as class,
  count(*) as files
from h group by header
"""

ADS_REPORT_PERIOD_SQL = r"""
with p as (
  select file_id, brand,
    list_filter(meta_lines, lambda x: trim(split_part(x, ',', 1)) = 'Período')[1] as line
  from export_files where source_type = 'ads'
), v as (
  select *, trim(substr(line, strpos(line, ',') + 1)) as val from p
), d as (
  select *, regexp_matches(val, '^[0-9]{2}/[0-9]{2}/[0-9]{4} *- *[0-9]{2}/[0-9]{2}/[0-9]{4}$') as fits,
    cast(try_strptime(regexp_extract(val, '^([0-9]{2}/[0-9]{2}/[0-9]{4})', 1), '%d/%m/%Y') as date)
      as d0,
    cast(try_strptime(regexp_extract(val, '([0-9]{2}/[0-9]{2}/[0-9]{4})$', 1), '%d/%m/%Y') as date)
      as d1
  from v
), s as (
  select *, case when line is null then 'missing' when not fits then 'bad_format'
                 when d0 is null or d1 is null then 'bad_date' when d0 > d1 then 'reversed'
                 else 'ok' end as status
  from d
)
select file_id, brand, case when status = 'ok' then d0 end as period_start,
  case when status = 'ok' then d1 end as period_end,
  case when status = 'ok' then cast(date_diff('day', d0, d1) + 1 as integer) end as days, status
from s
"""

MANIFEST_RECONCILIATION_SQL = """
with rows as (
  select file_id, 'orders' as kind, count(*) as n from order_export_lines group by file_id
  union all select file_id, 'shop_stats', count(*) from shop_stats_rows group by file_id
  union all select file_id, 'ads', count(*) from ads_rows group by file_id
), ids as (select file_id from export_files union select file_id from rows),
j as (
  select i.file_id, m.source_type, m.source_row_count as declared,
    (select sum(n) from rows r where r.file_id = i.file_id and r.kind = m.source_type) as own,
    (select sum(n) from rows r where r.file_id = i.file_id and r.kind <> m.source_type) as other,
    (select sum(n) from rows r where r.file_id = i.file_id) as total
  from ids i left join export_files m on m.file_id = i.file_id
)
select file_id, declared,
  case when source_type is null then coalesce(total, 0) else coalesce(own, 0) end as landed,
  case when source_type is null then 0 else coalesce(other, 0) end as wrong_type,
  case when source_type is null then 'orphan' when total is null then 'childless'
       when coalesce(other, 0) > 0 then 'wrong_type'
       when coalesce(own, 0) <> declared then 'count_mismatch' else 'ok' end as status
from j
"""

RAW_STRUCTURAL_CHECKS_SQL = """
with d as (
  select 'orders' as source_type, file_id, source_row_number from order_export_lines
  union all select 'shop_stats', file_id, source_row_number from shop_stats_rows
  union all select 'ads', file_id, source_row_number from ads_rows
), dups as (
  select source_type, file_id, 'duplicate_row_key' as "check", count(*) as count from (
    select source_type, file_id, source_row_number from d group by all having count(*) > 1)
  group by all
), forms as (
  select source_type, headers, count(*) as n from export_files group by all
), ref as (
  select source_type, headers as ref from forms
  qualify row_number() over (partition by source_type order by n desc, headers) = 1
), drift as (
  select f.source_type, f.file_id, 'schema_drift' as "check",
    cast(len(list_filter(range(1, greatest(len(f.headers), len(r.ref)) + 1),
         lambda i: f.headers[i] is distinct from r.ref[i])) as bigint) as count
  from export_files f join ref r on r.source_type = f.source_type
)
select * from dups union all select * from drift where count > 0
"""

BATCH_WINDOW_SQL = r"""
with files as (
  select file_id from export_files
  where source_type = 'orders' and brand = 'aurel'
    and uploaded_at >= timestamptz '2026-03-01 00:00:00+00'
    and uploaded_at < timestamptz '2026-04-01 00:00:00+00'
), l as (
  select case when regexp_matches(trim(order_created), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
              then cast(try_strptime(trim(order_created), '%Y-%m-%d %H:%M') as date) end as d
  from order_export_lines where file_id in (select file_id from files)
), a as (
  select (select count(*) from files) as files, count(*) as lines,
         count(*) filter (where d is null) as null_dates, min(d) as d0, max(d) as d1 from l
)
select 'aurel' as brand, files, lines, null_dates, d0, d1,
  cast(date_diff('day', d0, d1) + 1 as integer) as days,
  case when files = 0 then 'no_files' when lines = 0 then 'empty'
       when null_dates > 0 then 'null_dates' when date_diff('day', d0, d1) + 1 > 180 then 'too_wide'
       else 'ok' end as status
from a
"""

TYPED_ORDER_LINES_SQL = r"""
with files as (
  select file_id, row_number() over (partition by file_sha256, sheet_name
                                     order by uploaded_at, file_id) = 1 as is_new
  from export_files
), t as (
  select l.file_id, l.source_row_number, l.brand,
    list_transform([order_id, order_status, return_status, order_created, quantity, product_name,
                    sku_ref, variation_name, delivery_state],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as tx,
    list_transform([product_subtotal, order_amount, buyer_paid_shipping, estimated_shipping,
                    reverse_shipping, commission_fee_net, service_fee_net],
      lambda x: case when trim(x) in ('', '-') then null else trim(x) end) as m
  from order_export_lines l join files f on f.file_id = l.file_id and f.is_new
), v as (
  select *,
    list_transform(m, lambda x: case when regexp_matches(x, '^-?[0-9]+(\.[0-9]{3})*(,[0-9]{1,2})?$')
      then cast(replace(replace(x, '.', ''), ',', '.') as decimal(14,2)) end) as mv,
    case when regexp_matches(tx[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$')
         then try_strptime(tx[4], '%Y-%m-%d %H:%M') end as created,
    case when regexp_matches(tx[5], '^[0-9]+$') then try_cast(tx[5] as integer) end as qty,
    count(*) over (partition by file_id, source_row_number) as key_rows
  from t
)
select file_id, source_row_number, brand, tx[1] as order_id, tx[2] as order_status,
  tx[3] as return_status, created as order_created_at, qty as quantity,
  mv[1] as product_subtotal, mv[2] as order_amount, mv[3] as buyer_paid_shipping,
  mv[4] as estimated_shipping, mv[5] as reverse_shipping, mv[6] as commission_fee_net,
  mv[7] as service_fee_net, tx[7] as sku_ref, tx[6] as product_name, tx[8] as variation_name,
  tx[9] as delivery_state
from v
where tx[1] is not null and tx[2] is not null and created is not null and qty is not null
  and tx[6] is not null and mv[1] is not null and key_rows = 1
  and len(list_filter(list_zip(m, mv), lambda p: p[1] is not null and p[2] is null)) = 0
"""
