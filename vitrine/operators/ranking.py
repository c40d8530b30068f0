"""Ranking operators: running share (Pareto classes), nearest-rank percentiles, top-k.

Running share over a whole table is the one place where a plain window would run on a single
partition (a window with no partition key). ``running_sums`` range-partitions the rows on the
full ordering key instead (value, then the tie-break columns), so every slice is a contiguous piece
of the order and even a value shared by a third of the rows is split across slices. Slice totals
are prefix-summed on a table with one row per slice; the running sum inside a slice is a window
partitioned by slice. The result does not depend on how the input was laid out.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import checkpoint_root

PARETO_BOUNDS = ((50.0, "A"), (80.0, "B"), (95.0, "C"))  # class by share before the row, strict <


def running_sums(df: DataFrame, value: str, order: Sequence[Column], by: Sequence[str] = (),
                 rows_per_partition: int = 500_000) -> DataFrame:
    """Add, within each group of ``by`` (the whole table without it): ``position`` (from 1),
    ``sum_before`` (sum of ``value`` over the rows before this one) and ``total``. ``value`` must not
    be null and ``order`` must be total within a group.

    The rows are range-partitioned on the whole ordering key (Spark samples it), so each partition
    holds one contiguous slice of the order; a group that holds most rows, or a value that many rows
    share, is split too. Another run of that partitioning may cut elsewhere, so the rows are written
    with their slice to the shared checkpoint folder, and the slice totals as well as the running
    sums read that copy."""
    parts = max(1, -(-df.count() // rows_per_partition))
    if parts == 1:
        ranged = df.withColumn("_slice", F.lit(0))
    else:
        path = f"{checkpoint_root(df.sparkSession)}/slices-{uuid.uuid4().hex}"
        (df.repartitionByRange(parts, *by, *order).withColumn("_slice", F.spark_partition_id())
         .write.parquet(path))
        ranged = df.sparkSession.read.parquet(path)
    group = Window.partitionBy(*(by or [F.lit(1)]))
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_slice", *by)
               .agg(F.sum(value).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
               .select(F.col("_slice").alias("_in"), *[F.col(c).alias(f"_of_{c}") for c in by],
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_offset"),
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_offset"),
                       F.sum("_sum").over(group).alias("total")))
    same = F.col("_slice") == F.col("_in")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    inside = Window.partitionBy("_slice", *by).orderBy(*order)
    before = F.sum(value).over(inside.rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(offsets, same)
            .withColumn("position", F.col("_row_offset") + F.row_number().over(inside))
            .withColumn("sum_before", F.col("_sum_offset") + F.coalesce(before, F.lit(0)))
            .drop("_slice", "_in", "_sum_offset", "_row_offset", *[f"_of_{c}" for c in by]))


def running_sum_before(df: DataFrame, value: str, tiebreak: Sequence[Column],
                       rows_per_partition: int = 500_000) -> DataFrame:
    """Add ``sum_before`` and ``total`` of ``value`` over the whole table, largest value first."""
    return running_sums(df, value, [F.col(value).desc(), *tiebreak],
                        rows_per_partition=rows_per_partition).drop("position")


def kth_smallest(df: DataFrame, value: str, k: int, buckets: int = 256):
    """Exact k-th smallest ``value`` (1-based) without gathering the column in one task.

    Quantile edges split the values into buckets; bucket counts (a table of at most ``buckets``
    rows) locate the bucket holding rank k. Inside that bucket the distinct values are counted (a
    partial aggregate, so a value shared by many rows is one row) and their running count finds the
    k-th. Returns None when k is out of range."""
    if k < 1:
        return None
    v = F.col(value).cast("double")
    qs = df.agg(F.percentile_approx(v, [i / buckets for i in range(1, buckets)], 10_000)).first()[0]
    edges = sorted({float(x) for x in (qs or [])})
    bucket = (F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e < v))
              if edges else F.lit(0))
    b = df.select(F.col(value), bucket.alias("_b"))
    counts = sorted((r["_b"], r["n"]) for r in b.groupBy("_b").agg(
        F.count(F.lit(1)).alias("n")).collect())
    before = 0
    for bid, n in counts:
        if before + n >= k:
            distinct = b.filter(F.col("_b") == bid).groupBy(value).agg(F.count(F.lit(1)).alias("c"))
            cum = F.sum("c").over(Window.orderBy(F.col(value).asc())
                                  .rowsBetween(Window.unboundedPreceding, 0))
            hit = (distinct.withColumn("_cum", cum).filter(F.col("_cum") >= k - before)
                   .orderBy(F.col(value).asc()).select(value).first())
            return hit[0] if hit else None
        before += n
    return None


def pareto_class(prev_share: str | Column) -> Column:
    p = F.col(prev_share) if isinstance(prev_share, str) else prev_share
    expr = F.when(p < PARETO_BOUNDS[0][0], F.lit(PARETO_BOUNDS[0][1]))
    for bound, label in PARETO_BOUNDS[1:]:
        expr = expr.when(p < bound, F.lit(label))
    return expr.otherwise(F.lit("D"))


def share_before() -> Column:
    """Percentage of the total that lies before a row of ``running_sums``."""
    return F.col("sum_before").cast("double") * 100.0 / F.col("total").cast("double")


def pareto(df: DataFrame, value: str, tiebreak: Sequence[Column], **kw) -> DataFrame:
    """Pareto class of each row (value > 0 rows only): share of the total before the row."""
    r = running_sum_before(df.filter(F.col(value) > 0), value, tiebreak, **kw)
    return (r.withColumn("prev_share", share_before())
            .withColumn("class", pareto_class("prev_share")).drop("sum_before", "total"))


def nearest_rank(df: DataFrame, by: Sequence[str], value: str, p: float,
                 out: str = "value") -> DataFrame:
    """Percentile by nearest rank: sorted ascending, index round-half-even(p * (n - 1)).

    Null values are ignored. Groups here are brands of one channel (a bounded dimension)."""
    x = df.filter(F.col(value).isNotNull())
    w = Window.partitionBy(*by).orderBy(F.col(value).asc())
    wn = Window.partitionBy(*by)
    ranked = (x.withColumn("_rn", F.row_number().over(w))
              .withColumn("_n", F.count(F.lit(1)).over(wn)))
    idx = F.bround(F.lit(p) * (F.col("_n") - 1), 0).cast("long") + 1
    return ranked.filter(F.col("_rn") == idx).select(*by, F.col(value).alias(out))


def top_k(df: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int | None,
          rank_col: str = "rank") -> DataFrame:
    """``row_number`` ≤ k within each partition (Catalyst plans a WindowGroupLimit).

    Without a partition the top k are taken first (``TakeOrderedAndProject``: each task keeps its
    own k best), so the numbering window only ever sees k rows."""
    if not partition:
        if k is None:
            raise ValueError("a global ranking needs a limit")
        df = df.orderBy(*order).limit(k)
        return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*partition).orderBy(*order)
    r = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return r.filter(F.col(rank_col) <= k) if k is not None else r
