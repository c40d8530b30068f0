"""Interval operators without pairwise joins.

``count_overlaps`` counts, for each closed interval, the other intervals of its group that intersect
it. Instead of a self join (which inside a group compares every pair), it uses the identity

    overlaps(i) = #{j : start_j <= end_i} - #{j : end_j < start_i} - 1

(every interval ending before ``start_i`` also starts before ``end_i``). Both counts are running
counts over one sorted event stream per group: one sort, no pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_overlaps(df: DataFrame, group: Sequence[str], id_col: str, start: str, end: str,
                   out: str = "overlaps") -> DataFrame:
    """``df`` with ``out`` = number of other rows of the same group whose [start, end] intersects
    this row's; null when this row has no interval. Rows without an interval are never counted."""
    iv = df.filter(F.col(start).isNotNull() & F.col(end).isNotNull()).select(*group, id_col, start, end)
    # Stream A: starts (kind 0) and queries at end_i (kind 1); kind 0 sorts first on ties (<=).
    a = (iv.select(*group, F.col(start).alias("_k"), F.lit(0).alias("_kind"),
                   F.lit(None).cast(df.schema[id_col].dataType).alias("_id"))
         .unionByName(iv.select(*group, F.col(end).alias("_k"), F.lit(1).alias("_kind"),
                                F.col(id_col).alias("_id"))))
    wa = (Window.partitionBy(*group).orderBy("_k", "_kind")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts_le = (a.withColumn("_c", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(wa))
                 .filter(F.col("_kind") == 1).select(*group, F.col("_id").alias(id_col),
                                                     F.col("_c").alias("_starts_le")))
    # Stream B: ends (kind 1) and queries at start_i (kind 0); queries sort first on ties (<).
    b = (iv.select(*group, F.col(end).alias("_k"), F.lit(1).alias("_kind"),
                   F.lit(None).cast(df.schema[id_col].dataType).alias("_id"))
         .unionByName(iv.select(*group, F.col(start).alias("_k"), F.lit(0).alias("_kind"),
                                F.col(id_col).alias("_id"))))
    ends_lt = (b.withColumn("_c", F.sum(F.when(F.col("_kind") == 1, 1).otherwise(0)).over(wa))
               .filter(F.col("_kind") == 0).select(*group, F.col("_id").alias(id_col),
                                                   F.col("_c").alias("_ends_lt")))
    counts = starts_le.join(ends_lt, [*group, id_col]).select(
        *group, id_col, (F.col("_starts_le") - F.col("_ends_lt") - 1).cast("long").alias(out))
    return df.join(counts, [*group, id_col], "left")
