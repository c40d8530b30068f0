"""Compare two versions of a table: per-key diff, two-way set difference, aggregate parity.

All comparisons are null-safe (``<=>``): a null equals a null and differs from any value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType


def key_diff(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str],
             a_name: str = "a", b_name: str = "b") -> DataFrame:
    """Full outer join of two keyed tables with a status per key.

    status: '<a>_only', '<b>_only', 'changed' (any of ``cols`` differs null-safely) or 'same'.
    Output columns: keys, status, then ``<col>_<a>`` and ``<col>_<b>`` for every compared column."""
    left = a.select(*keys, *[F.col(c).alias(f"{c}__l") for c in cols]).withColumn("__l", F.lit(True))
    right = b.select(*[F.col(k).alias(f"{k}__rk") for k in keys],
                     *[F.col(c).alias(f"{c}__r") for c in cols]).withColumn("__r", F.lit(True))
    cond = reduce(lambda x, y: x & y, [F.col(k).eqNullSafe(F.col(f"{k}__rk")) for k in keys])
    j = left.join(right, cond, "full_outer")
    differs = reduce(lambda x, y: x | y,
                     [~F.col(f"{c}__l").eqNullSafe(F.col(f"{c}__r")) for c in cols], F.lit(False))
    status = (F.when(F.col("__r").isNull(), F.lit(f"{a_name}_only"))
              .when(F.col("__l").isNull(), F.lit(f"{b_name}_only"))
              .when(differs, F.lit("changed")).otherwise(F.lit("same")))
    key_cols = [F.coalesce(F.col(k), F.col(f"{k}__rk")).alias(k) for k in keys]
    return j.select(*key_cols, status.alias("status"),
                    *[F.col(f"{c}__l").alias(f"{c}_{a_name}") for c in cols],
                    *[F.col(f"{c}__r").alias(f"{c}_{b_name}") for c in cols])


def except_both(a: DataFrame, b: DataFrame, cols: Sequence[str],
                a_label: str = "a_only", b_label: str = "b_only",
                side_col: str = "side") -> DataFrame:
    """Distinct rows present in exactly one side (set difference both ways, nulls equal)."""
    aa = a.select(*cols)
    bb = b.select(*cols)
    return (aa.subtract(bb).withColumn(side_col, F.lit(a_label))
            .unionByName(bb.subtract(aa).withColumn(side_col, F.lit(b_label)))
            .select(side_col, *cols))


def to_scales(df: DataFrame, scales: dict[str, int]) -> DataFrame:
    """``df`` with decimals rounded to the scales of the table they are compared with, halves away from
    zero, as a database rounds them on writing. Integers and columns that ``df`` lacks are left alone;
    binary floats raise TypeError, because their rounding is not exact."""
    rounded = {}
    for name in scales.keys() & set(df.columns):
        kind = df.schema[name].dataType
        if isinstance(kind, (FloatType, DoubleType)):
            raise TypeError(f"{name} is a binary float; read it as a decimal")
        if isinstance(kind, DecimalType):
            digits = min(kind.precision - kind.scale + 1 + scales[name], 38)
            rounded[name] = F.col(name).cast(DecimalType(digits, scales[name]))
    return df.withColumns(rounded) if rounded else df


def exact_text(c: Column) -> Column:
    """Exact value as text for cross-type comparison (decimals keep their scale)."""
    return c.cast("string")


def long_metrics(df: DataFrame, keys: Sequence[str], metrics: dict[str, Column],
                 value_col: str = "value") -> DataFrame:
    """Aggregate ``metrics`` per ``keys`` and return them long: keys, metric, value (as text)."""
    agg = df.groupBy(*keys).agg(*[exact_text(m).alias(n) for n, m in metrics.items()])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias(value_col)) for n in metrics]))
    return agg.select(*keys, stacked.alias("_m")).select(*keys, "_m.metric", f"_m.{value_col}")


def parity(source: DataFrame, target: DataFrame, keys: Sequence[str], metrics: dict[str, Column],
           source_col: str = "source_value", target_col: str = "target_value") -> DataFrame:
    """Per key and metric: both sides' exact values and a null-safe equality flag."""
    s = long_metrics(source, keys, metrics, source_col)
    t = long_metrics(target, keys, metrics, target_col)
    j = s.join(t, [*keys, "metric"], "full_outer")
    return j.select(*keys, "metric", source_col, target_col,
                    F.col(source_col).eqNullSafe(F.col(target_col)).alias("equal"))
