"""Publication jobs: keep served tables in step with their sources without losing rows.

Every job computes its decision from DataFrames (what would change) before it writes, writes a new
version of the served table (:class:`vitrine.operators.publish.VersionedTable`) and checks the
version it wrote. The decision functions are pure DataFrame functions, so they also run as dry runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.exprs import count_if, sum0
from vitrine.functions.hashing import table_fingerprint
from vitrine.operators.diff import key_diff, parity
from vitrine.operators.publish import VersionedTable, append_rows, replace_window, upsert
from vitrine.plans.content import creator_days
from vitrine.plans.monitoring import BLOCKING_SOURCE_CHECKS
from vitrine.plans.period import closed_window
from vitrine.plans.products import product_days
from vitrine.sources.tables import Tables


# ----------------------------------------------------------------------------- incremental append


def append_new_days(loaded: DataFrame, source: DataFrame, date_col: str = "date",
                    channel_col: str = "marketplace_id") -> DataFrame:
    """Loaded rows plus source rows newer than their channel's loaded maximum (``appended`` flag).

    Each channel is compared with its own maximum, so an idle channel never blocks another; a
    channel with nothing loaded yet appends all of its rows."""
    maxima = loaded.groupBy(channel_col).agg(F.max(date_col).alias("_loaded_max"))
    new = (source.join(maxima, channel_col, "left")
           .filter(F.col("_loaded_max").isNull() | (F.col(date_col) > F.col("_loaded_max")))
           .drop("_loaded_max"))
    return (loaded.withColumn("appended", F.lit(False))
            .unionByName(new.withColumn("appended", F.lit(True))))


def scan_incremental(source: DataFrame, target: DataFrame, date_col: str = "ref_date",
                     lookback_days: int = 7) -> DataFrame:
    """Source rows from the target's loaded maximum date minus a lookback (all rows when the target
    is empty). The maximum is one small aggregate; the filter then prunes the source scan."""
    top = target.agg(F.max(date_col).alias("m")).first()["m"]
    if top is None:
        return source
    return source.filter(F.col(date_col) >= F.lit(top - dt.timedelta(days=lookback_days)))


# ----------------------------------------------------------------------------- window refresh


def refresh_diff(stored: DataFrame, recomputed: DataFrame, keys: Sequence[str],
                 measures: Sequence[str], d0: dt.date, d1: dt.date,
                 date_col: str = "date") -> DataFrame:
    """Per key inside [d0, d1]: 'stored_only', 'new_only', 'changed' or 'same', with both GMVs."""
    inside = F.col(date_col).between(F.lit(d0), F.lit(d1))
    return key_diff(stored.filter(inside), recomputed.filter(inside), keys, measures, "stored",
                    "new")


class RefreshVerificationError(RuntimeError):
    pass


def refresh_window_job(table: VersionedTable, recomputed: DataFrame, keys: Sequence[str],
                       measures: Sequence[str], d0: dt.date, d1: dt.date, backup_root: str,
                       scope: F.Column | None = None, date_col: str = "date") -> dict:
    """Recompute one window of a served table: diff, back up, replace, verify.

    ``scope`` narrows the refresh to one channel; rows outside the scope or the window are never
    touched, which the job proves with an order-independent fingerprint taken before and after.
    Nothing is written when every key is 'same'."""
    stored = table.read()
    scope = F.lit(True) if scope is None else scope
    inside = F.col(date_col).between(F.lit(d0), F.lit(d1))
    target = scope & inside
    diff = refresh_diff(stored.filter(scope), recomputed.filter(scope), keys, measures, d0, d1,
                        date_col)
    changed = diff.filter(F.col("status") != "same").count()
    if changed == 0:
        return {"changed": 0, "written": None}
    cols = stored.columns
    untouched = stored.filter(~F.coalesce(target, F.lit(False)))
    backup = (f"{backup_root.rstrip('/')}/{table.current_path().rsplit('/', 1)[-1]}"
              f"-{uuid.uuid4().hex[:8]}")
    stored.filter(target).write.mode("errorifexists").parquet(backup)
    before = tuple(table_fingerprint(untouched, cols, measures).first())

    def verify(written: DataFrame) -> None:
        rest = written.select(*cols).filter(~F.coalesce(target, F.lit(False)))
        if before != tuple(table_fingerprint(rest, cols, measures).first()):
            raise RefreshVerificationError("rows outside the refreshed window changed")

    path = table.publish(untouched.unionByName(recomputed.filter(target).select(*cols)),
                         verify=verify)
    return {"changed": changed, "written": path, "backup": backup}


def restore_decision(current_window: DataFrame, after_image: DataFrame,
                     before_image: DataFrame) -> DataFrame:
    """Whether a window can be restored: the current rows must equal the saved after-image as sets
    of full rows (duplicates ignored). One row: proceeds, rows_before, rows_after, differing."""
    cols = after_image.columns
    cur = current_window.select(*cols)
    differing = cur.subtract(after_image).union(after_image.subtract(cur))
    d = differing.agg(F.count(F.lit(1)).alias("differing"), F.lit(1).alias("_k"))
    b = before_image.agg(F.count(F.lit(1)).alias("rows_before"), F.lit(1).alias("_k"))
    a = after_image.agg(F.count(F.lit(1)).alias("rows_after"), F.lit(1).alias("_k"))
    j = d.join(b, "_k").join(a, "_k")
    return j.select((F.col("differing") == 0).alias("proceeds"),
                    F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
                    F.col("differing").cast("long"))


def restore_window_job(table: VersionedTable, before_image: DataFrame, after_image: DataFrame,
                       d0: dt.date, d1: dt.date, scope: F.Column | None = None,
                       date_col: str = "date") -> str | None:
    """Put the saved before-image back, only when the window still equals the after-image."""
    current = table.read()
    scope = F.lit(True) if scope is None else scope
    inside = F.col(date_col).between(F.lit(d0), F.lit(d1))
    decision = restore_decision(current.filter(scope & inside), after_image, before_image).first()
    if not decision["proceeds"]:
        return None
    untouched = current.filter(~F.coalesce(scope & inside, F.lit(False)))
    return table.publish(untouched.unionByName(before_image.select(*current.columns)))


# ----------------------------------------------------------------------------- snapshots


def snapshot_guard(current: DataFrame, new: DataFrame, min_ratio: float = 0.9,
                   money: str = "gross_revenue") -> DataFrame:
    """One row: current and new counts, the floor, whether the new snapshot may be published, and
    the new snapshot's money total."""
    c = current.agg(F.count(F.lit(1)).alias("current_rows"), F.lit(1).alias("_k"))
    n = new.agg(F.count(F.lit(1)).alias("new_rows"),
                F.sum(money).cast("decimal(24,2)").alias(f"{money}_new"), F.lit(1).alias("_k"))
    j = c.join(n, "_k")
    # Exact decimal product, so 90% of 30 rows is 27, never 26.999….
    minimum = F.floor(F.col("current_rows").cast("decimal(20,0)")
                      * F.lit(str(min_ratio)).cast("decimal(10,4)")).cast("long")
    return j.select(F.col("current_rows").cast("long"), F.col("new_rows").cast("long"),
                    minimum.alias("minimum"),
                    ((F.col("new_rows") >= 1) & (F.col("new_rows") >= minimum)).alias("published"),
                    f"{money}_new")


def publish_snapshot_job(table: VersionedTable, new: DataFrame, audit_root: str,
                         fingerprint_cols: Sequence[str], money: Sequence[str],
                         min_ratio: float = 0.9) -> dict:
    current = table.read()
    if current is None:
        current = new.limit(0)
    guard = snapshot_guard(current, new, min_ratio, money=money[0]).first().asDict()
    if not guard["published"]:
        return {**guard, "path": None}
    path = table.publish(new)
    fp = table_fingerprint(table.spark.read.parquet(path), fingerprint_cols, money).withColumn(
        "path", F.lit(path))
    append_rows(fp, f"{audit_root.rstrip('/')}/snapshot_fingerprints")
    return {**guard, "path": path}


# ----------------------------------------------------------------------------- sync if changed


def sync_metrics() -> dict:
    return {"rows": F.count(F.lit(1)), "gmv": F.sum("gmv"), "orders": F.sum("orders"),
            "min_date": F.min("date"), "max_date": F.max("date")}


def sync_parity(source: DataFrame, target: DataFrame) -> DataFrame:
    return parity(source, target, ["marketplace_id"], sync_metrics())


def sync_if_changed_job(source: DataFrame, target: VersionedTable) -> dict:
    current = target.read()
    if current is not None:
        unequal = sync_parity(source, current).filter(~F.col("equal")).count()
        if unequal == 0:
            return {"synced": False, "path": None}

    def verify(written: DataFrame) -> None:
        if sync_parity(source, written).filter(~F.col("equal")).count():
            raise RuntimeError("parity does not hold after sync")

    return {"synced": True, "path": target.publish(source, verify=verify)}


# ----------------------------------------------------------------------------- copy drift


def copy_drift(now: DataFrame, saved: DataFrame, keys: Sequence[str], group: Sequence[str],
               money: str = "gmv") -> DataFrame:
    """Per group: keys only in the current table, only in the saved copy, or drifted; money sums."""
    cols = [c for c in now.columns if c not in keys]
    d = key_diff(now, saved, keys, cols, "now", "saved")
    return d.groupBy(*group).agg(
        count_if(F.col("status") == "now_only").cast("long").alias("new_keys"),
        count_if(F.col("status") == "saved_only").cast("long").alias("missing_keys"),
        count_if(F.col("status") == "changed").cast("long").alias("drifted_keys"),
        F.coalesce(F.sum(f"{money}_now"), F.lit(0)).cast("decimal(24,2)").alias(f"{money}_now"),
        F.coalesce(F.sum(f"{money}_saved"), F.lit(0)).cast("decimal(24,2)").alias(f"{money}_saved"))


class SourceCheckFailure(RuntimeError):
    pass


def window_checks(rows: DataFrame, d0: dt.date, d1: dt.date, money: Sequence[str],
                  required: Sequence[str], in_scope: DataFrame, date_col: str = "date") -> DataFrame:
    """(check, count) over the rows meant for a window: a required column is null, a number is NaN or
    negative, the key of ``in_scope`` (such as an active shop's id) is unknown, the date lies outside."""
    key = in_scope.columns[0]
    known = F.broadcast(in_scope.select(F.col(key).alias("_known")).distinct())  # one row per shop
    j = rows.join(known, F.col(key) == F.col("_known"), "left")
    amounts = [F.col(m).cast("double") for m in money]
    flags = {
        "required_null": F.greatest(*[F.col(c).isNull() for c in required], F.lit(False)),
        "nan": F.greatest(*[F.coalesce(F.isnan(m), F.lit(False)) for m in amounts], F.lit(False)),
        "negative": F.greatest(*[F.coalesce(m < 0, F.lit(False)) for m in amounts], F.lit(False)),
        "foreign": F.col("_known").isNull(),
        "out_of_window": ~F.coalesce(F.col(date_col).between(F.lit(d0), F.lit(d1)), F.lit(False)),
    }
    return j.agg(*[count_if(f).alias(c) for c, f in flags.items()]).select(F.inline(F.array(
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("count")) for c in flags])))


def window_replace_job(table: VersionedTable, recomputed: DataFrame, d0: dt.date, d1: dt.date,
                       money: Sequence[str], required: Sequence[str], in_scope: DataFrame,
                       date_col: str = "date", checks: DataFrame | None = None) -> str:
    """Replace [d0, d1] of a served table. Nothing is written while :func:`window_checks` finds a bad row
    among the recomputed ones, or a blocking check of the daily source, given as ``checks``, counts any.
    Readers see the new version only after the count and sums of its window equal the recomputed ones."""
    found = window_checks(recomputed, d0, d1, money, required, in_scope, date_col)
    if checks is not None:
        found = found.union(checks.filter(F.col("check").isin(*BLOCKING_SOURCE_CHECKS)).select("check", "count"))
    if bad := [f"{r['check']}: {r['count']}" for r in found.filter(F.col("count") > 0).collect()]:
        raise SourceCheckFailure("; ".join(bad))
    inside = F.col(date_col).between(F.lit(d0), F.lit(d1))

    def measured(rows: DataFrame) -> tuple:
        return tuple(rows.filter(inside).agg(F.count(F.lit(1)), *[F.sum(m) for m in money]).first())

    def verify(written: DataFrame) -> None:
        if measured(written) != measured(recomputed):
            raise RuntimeError("the written window differs from the recomputed one")

    return table.publish(replace_window(table.read(), recomputed, date_col, d0, d1, origin_col=None),
                         verify=verify)


# ----------------------------------------------------------------------------- channel-1 daily facts


def publish_creator_days(t: Tables, table: VersionedTable, run_date: dt.date, days: int = 90) -> str:
    """Publish the creator fact: the whole history at first, later only the newest ``days`` closed
    days. Readers see the new version once its row count and sums equal the source's."""
    fresh, stored = creator_days(t, run_date), table.read()
    newest = fresh.agg(F.max("date")).first()[0]
    window = closed_window(run_date, days, newest)
    replaced = F.lit(True) if stored is None else F.col("date").between(F.lit(window.start),
                                                                        F.lit(window.end))
    source = (t.creator_daily.withColumnRenamed("ref_date", "date")
              .filter(F.col("date") < F.lit(run_date)).filter(replaced)
              .join(F.broadcast(t.active_shops.select("brand")), "brand", "left_semi"))
    expected = tuple(source.agg(
        F.count_distinct(F.struct("date", "brand", "creator_handle")), sum0("gmv"), sum0("orders"),
        sum0("live_sessions")).first())

    def verify(written: DataFrame) -> None:
        found = tuple(written.filter(replaced).agg(
            F.count(F.lit(1)), sum0("gmv_total"), sum0("orders"), sum0("live_sessions")).first())
        if found != expected:
            raise RefreshVerificationError(f"creator fact has {found}, its source {expected}")

    rows = fresh if stored is None else replace_window(stored, fresh, "date", window.start,
                                                       window.end, origin_col=None)
    return table.publish(rows, verify=verify)


def load_product_days(t: Tables, table: VersionedTable, audit_root: str,
                      lookback_days: int = 7) -> dict:
    """Load the channel-1 product fact: every date at first, later those from the newest loaded one
    less a lookback. Loaded keys are replaced, new ones added; each run leaves an audit row."""
    record = {"job": "product_days", "status": "failed", "rows": 0, "min_date": None,
              "max_date": None, "error": None}
    try:
        stored, source = table.read(), t.product_daily
        if stored is not None:
            source = scan_incremental(source, stored.withColumnRenamed("date", "ref_date"),
                                      lookback_days=lookback_days)
        fresh = product_days(source, t)
        loaded = fresh.agg(F.count(F.lit(1)), F.min("date"), F.max("date")).first()
        table.publish(fresh if stored is None else
                      upsert(stored, fresh, ("date", "brand", "product_id"), origin_col=None))
        record |= {"status": "ok", "rows": loaded[0], "min_date": loaded[1], "max_date": loaded[2]}
    except Exception as exc:
        record["error"] = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        append_rows(t.spark.createDataFrame(
            [record], "job STRING, status STRING, rows BIGINT, min_date DATE, max_date DATE, "
                      "error STRING"), f"{audit_root.rstrip('/')}/runs")
    return record
