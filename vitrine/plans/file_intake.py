"""Channel-3 exports as files: a manifest made by scanning a folder, and landing under changing headers.

The files are CSV, one per upload, under ``source_type=<type>/brand=<brand>/file_id=<id>/``. Above its
header a file may have any number of other lines. Headers change from one export to the next: columns
move, names gain white space, one name occurs twice. So the rows are first kept as they are, each with
all of its file's own headers, and a column is read from whichever of its headers has a value."""

from __future__ import annotations

import csv
import io
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from vitrine.operators.publish import path_exists
from vitrine.plans.exports import landed_rows, report_period
from vitrine.sources.tables import ROW_TABLE_OF_TYPE, SCHEMAS

#: Names that only the header line of a file of this type holds.
HEADER_NAMES = {"orders": ("order_id", "product_name"), "shop_stats": ("period_label",), "ads": ("ad_name",)}
_LARGEST_VALUE = 2**31 - 1


def _sheet(content: bytes | None, source_type: str) -> tuple[list[str], list[str], Iterator[list[str]]]:
    """A file's lines above the header, its header names and its rows. Raises ValueError without one."""
    if not content:
        raise ValueError("empty file")
    csv.field_size_limit(_LARGEST_VALUE)
    lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    above: list[str] = []
    for line in lines:
        names = next(csv.reader([line]), [])
        if {*HEADER_NAMES.get(source_type, ("",))} <= {name.strip() for name in names}:
            return above, names, filter(None, csv.reader(lines))
        above.append(line.rstrip("\r\n"))
    raise ValueError("no header line")


def unique_headers(names: list[str]) -> list[str]:
    """Header names with each repeated one as NAME__colN, N its position from 0."""
    seen: set[str] = set()
    return [f"{name}__col{at}" if name in seen else seen.add(name) or name for at, name in enumerate(names)]


def exported_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, brand, source_type, content) of every file in the folder; a folder without files gives
    no rows. Scans pass over files without bytes, so these are taken from the folder's listing.
    """
    names = {"file_id": "long", "brand": "string", "source_type": "string"}
    try:
        found = spark.read.format("binaryFile").load(folder)
        files = found.select(*[F.col(name).cast(kind) for name, kind in names.items()], "content")
    except AnalysisException:
        if path_exists(spark, folder):
            return spark.createDataFrame(
                [], "file_id long, brand string, source_type string, content binary")
        raise
    path = F.regexp_replace("path", r"\+", "%2B")  # folder names are escaped, and then the whole path
    listed = spark.createDataFrame([(path,) for path in found.inputFiles()], "path string").select(
        *[F.url_decode(F.url_decode(F.regexp_extract(path, f"/{name}=([^/]*)/", 1))).cast(kind).alias(name)
          for name, kind in names.items()], F.lit(b"").alias("content"))
    return files.union(listed.join(files.select("file_id"), "file_id", "left_anti").select(*files.columns))


_SHAPE = (StructType().add("above", ArrayType(StringType())).add("headers", ArrayType(StringType()))
          .add("data_rows", LongType()).add("error", StringType()))


@F.pandas_udf(_SHAPE)
def _shape(content: pd.Series, source_type: pd.Series) -> pd.DataFrame:
    def one(data: bytes | None, kind: str) -> tuple:
        try:
            above, headers, rows = _sheet(data, kind)
            return above, headers, sum(1 for _ in rows), None
        except (ValueError, csv.Error) as error:  # undecodable bytes are a ValueError too
            return None, None, 0, str(error)
    return pd.DataFrame([one(*pair) for pair in zip(content, source_type, strict=True)],
                        columns=["above", "headers", "data_rows", "error"])


def folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of a folder, from the files alone: (file_id, brand, source_type, sha256, copies,
    lines_above, headers, data_rows, period_start, period_end, error).

    ``copies`` counts the files with the same bytes, itself included. Only ads reports have a period. A
    file that can't be read has its ``error``, no headers and no rows, and the others are scanned."""
    files = (exported_files(spark, folder)
             .select("file_id", "brand", "source_type", F.sha2("content", 256).alias("sha256"),
                     _shape("content", "source_type").alias("file")))
    ads = F.col("source_type") == "ads"
    period = report_period(F.col("file.above"))
    files = files.select(
        "file_id", "brand", "source_type", "sha256", F.size("file.above").alias("lines_above"), "file.headers",
        "file.data_rows", *[F.when(ads, period[c]).alias(c) for c in ("period_start", "period_end")],
        "file.error")
    copies = files.groupBy("sha256").agg(F.count(F.lit(1)).alias("copies"))
    return files.join(copies, "sha256").select(
        "file_id", "brand", "source_type", "sha256", "copies",
        F.when(F.col("error").isNull(), F.col("lines_above")).alias("lines_above"), "headers", "data_rows",
        "period_start", "period_end", "error")


# ----------------------------------------------------------------------------- landing


def _rows_with_headers(files: DataFrame) -> DataFrame:
    """(file_id, brand, row_number, headers, payload) of every row; payload maps the file's own headers to
    the row's text. Rows shorter than the header lack the last names; longer ones keep the rest as
    __colN."""
    names = ["file_id", "brand", "row_number", "payload"]

    def batch_of(file: dict, last: int, payloads: list[dict[str, str]]) -> pa.RecordBatch:
        n = len(payloads)
        ends = np.cumsum([0, *map(len, payloads)], dtype=np.int32)
        flat = [pa.array(list(chain.from_iterable(part)), pa.string())
                for part in (payloads, map(dict.values, payloads))]
        return pa.RecordBatch.from_arrays(
            [pa.array([file["file_id"]] * n, pa.int64()), pa.array([file["brand"]] * n, pa.string()),
             pa.array(range(last - n + 1, last + 1), pa.int64()),
             pa.MapArray.from_arrays(pa.array(ends), *flat)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                file = batch.slice(at, 1).to_pylist()[0]
                out, number = [], 0
                try:
                    _, headers, found = _sheet(file["content"], file["source_type"])
                    known = unique_headers(headers)
                    for number, values in enumerate(found, 1):
                        extra = [f"__col{at}" for at in range(len(known), len(values))]
                        out.append(dict(zip([*known, *extra] if extra else known, values)))
                        if len(out) == 10_000:
                            yield batch_of(file, number, out)
                            out = []
                except (ValueError, csv.Error):
                    continue  # the manifest names the file and its error
                yield batch_of(file, number, out)

    return files.mapInArrow(rows, "file_id long, brand string, row_number long, payload map<string,string>")


def land_files_job(spark: SparkSession, folder: str, landing_root: str, source_type: str = "orders"
                   ) -> dict[str, int]:
    """Keep the raw rows of all files of one type that have not landed yet; returns how many files and
    rows came in. The manifest is written last and names the run, so that a run that stops half-way can
    be repeated. Files that can't be read are not landed, and are tried again next time."""
    manifest = f"{landing_root}/manifest"
    files = exported_files(spark, folder).filter(F.col("source_type") == source_type)
    if path_exists(spark, manifest):
        files = files.join(spark.read.parquet(manifest).select("file_id"), "file_id", "left_anti")
    run = uuid.uuid4().hex
    table = ROW_TABLE_OF_TYPE[source_type]
    _rows_with_headers(files).write.parquet(f"{landing_root}/{table}/run={run}")
    landed = (files.select("file_id", "brand", _shape("content", "source_type").alias("file"))
              .select("file_id", "brand", "file.headers", "file.data_rows", F.lit(run).alias("run"))
              .filter("headers is not null"))
    landed.write.mode("append").parquet(manifest)
    new = spark.read.parquet(manifest).filter(F.col("run") == run)
    n, rows = new.agg(F.count(F.lit(1)), F.coalesce(F.sum("data_rows"), F.lit(0))).first()
    return {"files": n, "rows": rows}


def _plain(header: str) -> str:
    return re.sub(r"__col\d+$", "", header).strip()


def header_values(payload: Column, names: list[str], forms: list[list[str]]) -> Column:
    """For each of ``names`` the first non-empty text under any header that is the name but for outer
    white space and repetition; null without one. ``forms`` are the header lines that files have: rows
    with just these headers are read by position, others by header."""
    def first_texts(places: list[list], kind: str, text_at: Callable[[Column], Column]) -> Column:
        each = F.array(*[F.array(*map(F.lit, found)).cast(f"array<{kind}>") for found in places])
        return F.transform(each, lambda found: F.get(
            F.filter(F.transform(found, text_at), lambda text: text != ""), F.lit(0)))

    def headers_of(known: list[str]) -> list[list[str]]:
        return [[h for h in sorted(set(known)) if _plain(h) == name] for name in names]

    texts = first_texts(headers_of([h for form in forms for h in form]), "string", lambda h: payload[h])
    for form in forms:
        places = [[form.index(h) for h in found] for found in headers_of(form)]
        same = F.map_keys(payload) == F.array(*map(F.lit, form))
        texts = F.when(same, first_texts(places, "int", lambda at: F.get(F.map_values(payload), at))).otherwise(texts)
    return texts


def landed_lines(spark: SparkSession, landing_root: str, source_type: str = "orders") -> DataFrame:
    """Landed rows with the columns of their raw row table, whatever headers their files had."""
    # A few names per export format, whatever the number of files.
    variants = spark.read.parquet(f"{landing_root}/manifest").select("headers").distinct().collect()
    forms = [unique_headers(row.headers) for row in variants]
    table = ROW_TABLE_OF_TYPE[source_type]
    columns = [part.strip().split(" ") for part in SCHEMAS[table].split(",")]
    texts = [name for name, _ in columns if name not in ("file_id", "brand")]
    rows = landed_rows(spark, landing_root, table).select(
        "file_id", "brand", header_values(F.col("payload"), texts, forms).alias("texts"))
    return rows.select(*[F.col(name) if name in ("file_id", "brand")
                         else F.col("texts")[texts.index(name)].try_cast(kind).alias(name)
                         for name, kind in columns])
