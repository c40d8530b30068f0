"""From raw documents to a training mix, in stages that each read what the last one kept.

    run(spark, root)    applies all stages to the documents table under ``root``

A stage takes (spark, docs, root) and returns a DataFrame, which ``run`` writes as Parquet to the
shared checkpoint folder and reads again for the next stage. All but the last return the columns of
documents. The last stage returns the mix: the remaining documents with taken, the number of words
of each that the mix takes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contaminated
from vitrine.llm.jaccard_links import near_duplicate_groups
from vitrine.llm.line_dedup import without_shared_lines
from vitrine.llm.quality_lm import judged
from vitrine.llm.queries import table
from vitrine.llm.source_mix import mixed
from vitrine.llm.store import if_small, stored


def accept_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that read like the trusted texts in their language."""
    return judged(docs, table(spark, root, "labels")).filter("accepted").select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without boilerplate lines; those that lose all their text go."""
    cleaned = without_shared_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    return (cleaned.filter(~F.coalesce(emptied, F.lit(False)))
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars")))
            .select(docs.columns))


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number of their own, in a column whose name is free: ids may be missing or
    repeated, and rows may be equal."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def _without(docs: DataFrame, row: str, removed: DataFrame) -> DataFrame:
    removed = stored(removed.select(F.col("doc_id").alias(row)).distinct(), "removed")
    return docs.join(if_small(removed), row, "left_anti").drop(row)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, equal rows and rows without a doc_id included."""
    docs, row = _numbered(docs)
    groups = near_duplicate_groups(docs.select(F.col(row).alias("doc_id"), "text"))
    return _without(docs, row, groups.filter("doc_id != component_id"))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs, row = _numbered(docs)
    leaks = contaminated(docs.select(F.col(row).alias("doc_id"), "text"), table(spark, root, "benchmark"))
    return _without(docs, row, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with taken: how many of their words the mix takes, repeats counted."""
    parts = (mixed(docs).groupBy("doc_id", "text_code").agg(F.min("taken").alias("taken"))
             .toDF("_doc", "_code", "taken"))
    return (docs.drop("taken").join(if_small(stored(parts, "mix")), F.col("doc_id").eqNullSafe(F.col("_doc"))
                                    & (F.xxhash64("text") == F.col("_code")), "left").drop("_doc", "_code"))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", remove_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_items),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
