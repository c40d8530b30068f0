"""Remove lines that many sites share.

For every distinct line a HyperLogLog sketch of the sites it occurs on is merged by aggregation, so
a line on millions of pages costs one small sketch per task. Where the estimate is near the
threshold, the sites are counted exactly. Lines of a few words count like all others; lines of
marks alone, such as a closing brace, are structure and always stay. Shared lines go from every
document but the one with the smallest doc_id among those that have them, so no text is lost
altogether."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import if_small, stored

MIN_SITES = 5
SKETCH_BITS = 8
_TEXT = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"  # a letter, a digit or anything beyond ASCII
_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)  # four standard errors of a sketch's estimate


def _bare(line: Column) -> Column:
    """The line without surrounding blanks and without the carriage return of some files."""
    return F.trim(line, F.lit(" \t\r"))


def _code(line: Column) -> Column:
    return F.xxhash64(_bare(line))


def _lines(docs: DataFrame, site: str) -> DataFrame:
    return (docs.select(F.col("doc_id").cast("long"), F.col(site).alias("site"),
                        F.explode(F.split("text", "\n")).alias("line"))
            .filter(F.col("line").rlike(_TEXT))
            .select("doc_id", "site", _code(F.col("line")).alias("code")))


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, site: str = "source") -> DataFrame:
    """(code, keeper) of every line on at least ``min_sites`` sites; keeper is the smallest doc_id
    that has it. A null site is none; lines without letters and digits are never shared."""
    lines = _lines(docs, site)
    spread = stored(
        lines.groupBy("code").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"),
                                  F.count("*").alias("places"), F.min("doc_id").alias("keeper"))
        .filter(F.col("places") >= min_sites)
        .select("code", "keeper", F.hll_sketch_estimate("sites").alias("sites"))
        .filter(F.col("sites") >= int(min_sites * (1 - _ERROR))), "line-spread")
    clear = F.col("sites") > min_sites * (1 + _ERROR) + 1
    near = if_small(spread.filter(~clear).select("code"))
    exact = (lines.join(near, "code", "left_semi").groupBy("code")
             .agg(F.countDistinct("site").alias("exact")).filter(F.col("exact") >= min_sites))
    return (spread.filter(clear).select("code", "keeper")
            .union(spread.filter(~clear).join(exact, "code").select("code", "keeper")))


def without_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES,
                         site: str = "source") -> DataFrame:
    """``docs`` (doc_id, text and the ``site`` column) with shared lines taken out of ``text``, and
    the number taken as lines_removed. Every row and column stays.

    Lines are compared without surrounding blanks and carriage returns. Null and empty texts stay as they are; a text
    may become empty. Rows that repeat a doc_id keep the same lines. Rows without a doc_id lose
    nothing."""
    shared = stored(shared_lines(docs, min_sites, site), "shared-lines")
    drops = (_lines(docs, site).join(if_small(shared), "code")
             .filter("doc_id != keeper").groupBy("doc_id")
             .agg(F.collect_set("code").alias("_drops")))  # at most one document's own lines
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_drops", _code(line)))
    touched = F.col("_drops").isNotNull() & F.col("text").isNotNull()
    names = [F.col(c) for c in docs.columns if c not in ("text", "lines_removed")]
    joined = docs.join(drops.withColumnRenamed("doc_id", "_doc"),
                       F.col("doc_id") == F.col("_doc"), "left").withColumn(
        "_kept", F.when(touched, kept))
    return joined.select(
        *names, F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.size(lines) - F.size("_kept")).otherwise(0).alias("lines_removed"))
