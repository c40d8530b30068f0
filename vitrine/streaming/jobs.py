"""Structured Streaming jobs that keep served tables current as source rows arrive.

All three jobs read a folder of Parquet files as a stream with an explicit schema and handle each
micro-batch in ``foreachBatch``:

* ``run_intraday`` — hourly channel-1 GMV, orders and customers per brand from the order feed.
  Each order counts once with its latest version, which Spark's state store keeps by order. A later
  version moves the order's contribution to wherever it now lands, and only the days that a changed
  order was or is in are written again.
* ``run_late_rows`` — daily source loads rewrite the served daily keys they touch with the latest
  load seen so far (restated days converge to their latest load).
* ``run_dedup_lines`` — raw export rows whose (content hash, sheet, row number) already arrived in an
  earlier upload are dropped, looking back over a bounded horizon of uploads.

Exactly-once output: every table version a batch writes carries the batch id. After a stop, the
stream restarts from its checkpoint; a batch whose output version is already committed is skipped, so
nothing is counted twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from vitrine.functions.exprs import count_if
from vitrine.functions.lookups import VIDEO_ELIGIBLE
from vitrine.operators.dedup import latest_per_key
from vitrine.operators.publish import DayVersionedTable, VersionedTable
from vitrine.sources.tables import SCHEMAS

ORDER_KEY = ["order_id"]
DAILY_KEY = ["ref_date", "marketplace_id", "brand"]


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         every: str | None = None, output_mode: str = "append"):
    """Start the stream. By default it processes everything available and stops (``availableNow``,
    for scheduled runs); with ``every`` ('1 minute') it keeps running and the query is returned."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if every is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=every).start()


def read_feed(spark: SparkSession, source_dir: str, table: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


# ----------------------------------------------------------------------------- intraday


def hourly_from_orders(current: DataFrame) -> DataFrame:
    """Hourly rows from current order versions: one row per (brand, hour) with any order; GMV,
    orders and distinct customers over orders that count as sales."""
    eligible = F.col("order_status").isin(*VIDEO_ELIGIBLE)
    hour = F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz")
    return current.groupBy("brand", hour.alias("hour")).agg(
        F.coalesce(F.sum(F.when(eligible, F.col("sub_total"))), F.lit(0)).cast("decimal(24,2)")
        .alias("gmv"),
        count_if(eligible).cast("long").alias("orders"),
        F.count_distinct(F.when(eligible, F.col("buyer_id"))).cast("long").alias("customers"))


def current_video_orders(orders: DataFrame, brands: DataFrame) -> DataFrame:
    o = orders.filter(F.col("marketplace_id") == 1).join(F.broadcast(brands), "brand", "left_semi")
    return latest_per_key(o, ORDER_KEY, [F.col("updated_at"), F.col("row_id")])


_HOUR_ROWS = ("brand string, hour timestamp_ntz, buyer_id bigint, orders bigint, sales bigint, "
              "gmv decimal(24,2), date date")
_HOURLY = ("brand string, hour timestamp_ntz, gmv decimal(24,2), orders bigint, customers bigint, "
           "date date")
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderMoves(StatefulProcessor):
    """Keeps the latest version of each order. When a newer one arrives, the old version's share of its
    hour is taken back and the new version's share is added."""

    PLACE = ("brand", "hour", "buyer_id", "sales", "gmv")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState(
            "latest", "updated bigint, row_id bigint, brand string, hour string, buyer_id bigint, "
                      "sales bigint, gmv decimal(24,2)")

    def handleInputRows(self, key: tuple, rows: Iterator[Row],
                        timerValues: TimerValues) -> Iterator[Row]:
        def age(version) -> tuple:  # missing times and row numbers come first
            return tuple((x is not None, x or 0) for x in version[:2])

        old = self.latest.get() if self.latest.exists() else None
        new = max(((r.updated, r.row_id, *(r[x] for x in self.PLACE)) for r in rows), key=age)
        if old is not None and age(new) <= age(old):
            return
        self.latest.update(new)
        for sign, version in ((-1, old), (1, new)):
            if version is not None:
                brand, hour, buyer, sales, gmv = version[2:]
                yield Row(brand=brand, hour=hour, buyer_id=buyer, orders=sign, sales=sign * sales,
                          gmv=sign * gmv)

    def close(self) -> None:
        pass


def order_moves(orders: DataFrame, brands: DataFrame) -> DataFrame:
    """What each batch of the order stream adds to and takes from (brand, hour, buyer)."""
    counts = F.coalesce(F.col("order_status").isin(*VIDEO_ELIGIBLE), F.lit(False))
    rows = orders.filter(F.col("marketplace_id") == 1).join(brands, "brand", "left_semi").select(
        "order_id", F.unix_micros(F.col("updated_at").cast("timestamp")).alias("updated"),
        "row_id", "brand",
        F.date_trunc("hour", F.col("created_at")).cast("timestamp_ntz").cast("string").alias("hour"),
        "buyer_id", counts.cast("bigint").alias("sales"),
        F.coalesce(F.when(counts, F.col("sub_total")), F.lit(0)).cast("decimal(24,2)").alias("gmv"))
    return rows.groupBy("order_id").transformWithState(
        OrderMoves(), "brand string, hour string, buyer_id bigint, orders bigint, sales bigint, "
                      "gmv decimal(24,2)", "update", "none")


def _last_batch(table: DayVersionedTable) -> int:
    entries = table.entries()
    return -1 if entries is None else entries.agg(F.max("batch")).first()[0]


def _of_days(table: DayVersionedTable, days: list[dt.date]) -> DataFrame:
    return table.read().filter(F.col(table.parts[-1]).isin(days))


def intraday_batch(buyers: DayVersionedTable, hourly: DayVersionedTable, moves_root: str,
                   batch: DataFrame, batch_id: int) -> None:
    """Bring the days that a batch touches up to date, first per buyer, then per hour."""
    if _last_batch(hourly) >= batch_id:
        return
    # Written once, so that reading the moves again does not run the stateful step again.
    path = f"{moves_root}/{batch_id}-{uuid.uuid4().hex}"
    hour = F.col("hour").cast("timestamp_ntz")
    no_day = F.lit(dt.date(1970, 1, 1))  # orders without a creation time
    (batch.withColumn("hour", hour).withColumn("date", F.coalesce(F.to_date("hour"), no_day))
     .write.parquet(path))
    moves = batch.sparkSession.read.schema(_HOUR_ROWS).parquet(path)
    days = moves.select("date").distinct().withColumn("batch", F.lit(batch_id))
    touched = [row["date"] for row in days.collect()]
    if _last_batch(buyers) < batch_id:
        place = ["brand", "hour", "buyer_id", "date"]
        sums = [F.sum(x).alias(x) for x in ("orders", "sales")]
        rows = (_of_days(buyers, touched).unionByName(moves).groupBy(*place)
                .agg(*sums, F.sum("gmv").cast("decimal(24,2)").alias("gmv")).filter("orders > 0"))
        buyers.publish(rows, days)
    hours = _of_days(buyers, touched).groupBy("brand", "hour", "date").agg(
        F.sum("gmv").cast("decimal(24,2)").alias("gmv"), F.sum("sales").alias("orders"),
        F.count(F.when(F.col("sales") > 0, F.col("buyer_id"))).alias("customers"))
    hourly.publish(hours, days)


def run_intraday(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                 brands: DataFrame, max_files_per_trigger: int | None = None,
                 every: str | None = None) -> DayVersionedTable:
    """Follow the order feed under ``source_dir``; returns the hourly result table."""
    buyers = DayVersionedTable(spark, f"{out_root}/intraday_buyers", _HOUR_ROWS)
    hourly = DayVersionedTable(spark, f"{out_root}/intraday_hourly", _HOURLY)
    moves = order_moves(read_feed(spark, source_dir, "shop_orders", max_files_per_trigger), brands)
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, _ROCKSDB)  # the only store that keeps state of this kind
    try:
        _run(moves, lambda df, number: intraday_batch(buyers, hourly, f"{out_root}/intraday_moves", df,
                                                      number), checkpoint, every, "update")
    finally:
        spark.conf.set(setting, before)
    return hourly


def intraday_pace(hourly: DataFrame, day: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """Running GMV by hour of ``day`` per brand, against yesterday and the 7-day same-hour mean,
    with a projection for the whole day from the active hours so far."""
    h = hourly.select("brand", F.to_date("hour").alias("day"), F.hour("hour").alias("hod"), "gmv")
    first_day = day - dt.timedelta(days=7)
    h = h.filter(F.col("day").between(F.lit(first_day), F.lit(day)))
    brands = h.filter(F.col("day") == F.lit(day)).select("brand").distinct()
    # A full 24-hour grid per brand and day (8 days × 24 hours per brand, generated per brand row).
    grid = brands.select("brand", F.explode(F.sequence(F.lit(first_day), F.lit(day))).alias("day"))
    grid = grid.select("brand", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"))
    g = grid.join(h, ["brand", "day", "hod"], "left").withColumn(
        "gmv", F.coalesce(F.col("gmv"), F.lit(0)))
    # Each window holds one brand-day: 24 rows.
    w = Window.partitionBy("brand", "day").orderBy("hod").rowsBetween(Window.unboundedPreceding, 0)
    g = (g.withColumn("running", F.sum("gmv").over(w))
         .withColumn("active", F.sum(F.when(F.col("gmv") > 0, 1).otherwise(0)).over(w)))
    today = g.filter(F.col("day") == F.lit(day)).select("brand", "hod", "running", "active")
    yday = g.filter(F.col("day") == F.lit(day - dt.timedelta(days=1))).select(
        "brand", "hod", F.col("running").alias("yesterday_running"))
    week = (g.filter(F.col("day") < F.lit(day)).groupBy("brand", "hod")
            .agg((F.sum("running").cast("double") / 7.0).alias("mean_7d")))
    first_hour = (hourly.filter(F.to_date("hour") == F.lit(day))
                  .groupBy("brand").agg(F.min(F.hour("hour")).alias("_first")))
    j = (today.join(yday, ["brand", "hod"], "left").join(week, ["brand", "hod"], "left")
         .join(first_hour, "brand").filter(F.col("hod") >= F.col("_first")))
    return j.select(
        "brand", F.col("hod").cast("int").alias("hour"),
        F.col("running").cast("decimal(24,2)").alias("running_gmv"),
        F.col("yesterday_running").cast("decimal(24,2)"), "mean_7d",
        F.col("active").cast("int").alias("active_hours"),
        F.when(F.col("active") > 0, F.col("running").cast("double") / F.col("active") * 24.0)
        .alias("projection"))


# ----------------------------------------------------------------------------- late rows


def _latest_loads(df: DataFrame) -> DataFrame:
    return latest_per_key(df, DAILY_KEY, [F.col("loaded_at"), F.col("gmv"), F.col("orders")])


def late_rows_batch(served: DayVersionedTable, shops: DataFrame, d0: dt.date, d1: dt.date,
                    batch: DataFrame, batch_id: int) -> None:
    if _last_batch(served) >= batch_id:
        return
    rows = (batch.filter(F.col("ref_date").between(F.lit(d0), F.lit(d1)))
            .join(shops.select("brand"), "brand", "left_semi")
            .select(*DAILY_KEY, "gmv", "orders", "visitors", "ad_spend", "loaded_at"))
    days = rows.select("ref_date").distinct().withColumn("batch", F.lit(batch_id))
    earlier = _of_days(served, [row["ref_date"] for row in days.collect()])
    served.publish(_latest_loads(earlier.unionByName(rows)), days)


def run_late_rows(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                  shops: DataFrame, d0: dt.date, d1: dt.date,
                  max_files_per_trigger: int | None = None,
                  every: str | None = None) -> DayVersionedTable:
    """Follow the daily loads under ``source_dir``; returns the served table. A batch writes only the
    days it has rows for."""
    served = DayVersionedTable(
        spark, f"{out_root}/served_daily",
        "ref_date date, marketplace_id int, brand string, gmv decimal(18,2), orders bigint, "
        "visitors bigint, ad_spend decimal(18,2), loaded_at timestamp", day="ref_date")
    stream = read_feed(spark, source_dir, "brand_daily", max_files_per_trigger)
    _run(stream, lambda df, bid: late_rows_batch(served, shops, d0, d1, df, bid), checkpoint, every)
    return served


def served_daily_view(served: DataFrame, shops: DataFrame) -> DataFrame:
    """The served daily rows in their published shape (loja_id from the shop dimension)."""
    return served.join(F.broadcast(shops.select("brand", "loja_id")), "brand").select(
        F.col("ref_date").alias("date"), "loja_id", "marketplace_id", "gmv", "orders",
        F.nullif(F.col("visitors"), F.lit(0)).alias("visitors"), "ad_spend")


# ----------------------------------------------------------------------------- export row dedup

LINE_KEY = ["file_sha256", "sheet_name", "source_row_number"]


def dedup_batch(kept: VersionedTable, files: DataFrame, horizon_days: int, batch: DataFrame,
                batch_id: int) -> None:
    number = batch_id + 1
    if kept.has_version(number):
        return
    fresh = _first_upload(batch.join(files, "file_id").select(
        *LINE_KEY, "uploaded_at", "file_id", "order_id"))
    earlier = all_batches(batch.sparkSession, kept)
    newest = earlier.agg(F.max("uploaded_at")).first()[0] if earlier else None
    if newest is not None:
        # The rows kept so far are the keys seen so far: nothing else is stored.
        seen = earlier.filter(F.col("uploaded_at") >= F.lit(newest - dt.timedelta(days=horizon_days)))
        fresh = fresh.join(seen, (fresh.file_sha256 == seen.file_sha256)
                           & fresh.sheet_name.eqNullSafe(seen.sheet_name)
                           & (fresh.source_row_number == seen.source_row_number), "left_anti")
    kept.publish(fresh, number=number)


def _first_upload(rows: DataFrame) -> DataFrame:
    """Per key, the row of the earliest upload (upload time, then file id), smaller order id first."""
    best = F.min(F.struct("uploaded_at", "file_id", "order_id")).alias("_b")
    return rows.groupBy(*LINE_KEY).agg(best).select(
        *LINE_KEY, "_b.uploaded_at", "_b.file_id", "_b.order_id")


def run_dedup_lines(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                    files: DataFrame, horizon_days: int = 60,
                    max_files_per_trigger: int | None = None,
                    every: str | None = None) -> VersionedTable:
    """Follow the raw order-line feed; each batch keeps rows whose key was not seen in the horizon.
    ``files`` is the manifest (file_id, file_sha256, sheet_name, uploaded_at)."""
    kept = VersionedTable(spark, f"{out_root}/first_lines")
    stream = read_feed(spark, source_dir, "order_export_lines", max_files_per_trigger)
    _run(stream, lambda df, bid: dedup_batch(kept, files, horizon_days, df, bid), checkpoint,
         every)
    return kept


def all_batches(spark: SparkSession, table: VersionedTable) -> DataFrame | None:
    """Union of every committed batch version of an append-per-batch table."""
    paths = [f"{table.base}/{name}" for name in table.committed_versions()]
    return spark.read.parquet(*paths) if paths else None
