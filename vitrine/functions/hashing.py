"""Row hashes and order-independent table fingerprints.

* ``canonical_json``: a JSON object of the chosen columns, keys sorted by code point, nulls written as
  JSON null, no white space, non-ASCII kept as UTF-8 — the same text for equal rows on any engine.
* ``table_fingerprint``: count, sum of the first 15 hex digits of each row's MD5, and exact money sums.
  Sums commute, so the result does not depend on row order, file layout or partitioning, and it is a
  plain aggregate (partial per task, one tiny shuffle).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "<null>"


def canonical_json(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    names = sorted((c for c in df.columns if c not in exclude), key=lambda s: [ord(ch) for ch in s])
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def row_sha256(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    return F.sha2(canonical_json(df, exclude), 256)


def canonical_value(c: str, dtype: T.DataType) -> Column:
    """Text of one value: decimals with exactly two places, integers in base 10, null marker."""
    x = F.col(c)
    if isinstance(dtype, T.DecimalType):
        text = x.cast("decimal(38,2)").cast("string")
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = x.cast("string")
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(NULL_MARKER))


def row_md5(df: DataFrame, cols: Sequence[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.md5(F.concat_ws("|", *[canonical_value(c, types[c]) for c in cols]))


def table_fingerprint(df: DataFrame, cols: Sequence[str], money: Sequence[str]) -> DataFrame:
    """One row: rows, hash_sum (decimal(38,0)) and an exact sum per money column."""
    h = row_md5(df, cols)
    prefix = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                  F.coalesce(F.sum(prefix), F.lit(0)).cast("decimal(38,0)").alias("hash_sum"),
                  *[F.sum(m).cast("decimal(24,2)").alias(f"{m}_sum") for m in money])
