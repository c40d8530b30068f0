"""Pick one row per key: latest version, winning file, first upload.

``latest_per_key`` is a grouped ``max`` over a struct ``(preference..., row)``. Unlike a
``row_number`` window it is a partial aggregate: each task keeps only its best row per key before
the shuffle, so a hot key costs one row per task on the wire, not all of its rows in one task.
Struct ordering puts null below any value, which gives "nulls last" for the preferred-larger fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], prefer: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``prefer`` tuple is largest (null smallest, field by
    field). The full row takes part in the comparison last, so the pick is deterministic."""
    payload = [c for c in df.columns if c not in keys]
    ordering = [p.alias(f"_p{i}") for i, p in enumerate(prefer)]
    best = F.max(F.struct(*ordering, F.struct(*payload).alias("_row"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best._row.*")


def desc_nulls_last(c: str) -> Column:
    """Preference field: larger wins, null loses."""
    return F.col(c)


def earliest_ts_nulls_last(c: str) -> Column:
    """Preference field: earliest timestamp wins, null loses."""
    x = F.col(c)
    return F.struct(x.isNotNull().alias("present"),
                    (-F.unix_micros(x.cast("timestamp"))).alias("neg"))


def smallest(c: str) -> Column:
    """Preference field: smallest number wins (null loses)."""
    x = F.col(c)
    return F.struct(x.isNotNull().alias("present"), (-x).alias("neg"))


def winning_file_lines(lines: DataFrame, keys: Sequence[str] = ("brand", "order_id"),
                       file_col: str = "file_id") -> DataFrame:
    """Keep every line of the file that wins each order: the order's largest file id.

    One shuffle on the order key with a partition maximum; no self join. An order's lines across
    its files form a small group, so the window never concentrates a large key."""
    w = Window.partitionBy(*keys)
    return (lines.withColumn("_win", F.max(file_col).over(w))
            .filter(F.col(file_col) == F.col("_win")).drop("_win"))
