"""The operators of this subpackage over the tables under a root folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.decontamination import contaminated
from vitrine.llm.embedding_dedup import near_duplicate_vectors
from vitrine.llm.filter_audit import TEXT_FILTERS, document_failures, filter_interactions
from vitrine.llm.importance_resampling import resampled
from vitrine.llm.jaccard_links import near_duplicate_groups
from vitrine.llm.license_scan import license_notices
from vitrine.llm.line_dedup import without_shared_lines
from vitrine.llm.packing import packed
from vitrine.llm.source_mix import mixed
from vitrine.llm.toxicity_fm import toxicity
from vitrine.llm.url_trust import url_verdicts


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of the item they hold."""
    return contaminated(table(spark, root, "documents"), table(spark, root, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of vectors of one label that point in nearly the same direction."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose text has lost the lines that many sources share."""
    return without_shared_lines(table(spark, root, "documents")).select(
        "doc_id", "text", "lines_removed")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, learned from labelled ones."""
    return toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages' addresses are allowed, by rule or by the trust of their host."""
    return url_verdicts(table(spark, root, "pages"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document."""
    return license_notices(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixed(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicate_groups(table(spark, root, "documents"))


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """What each of five quality filters removes per source, in every order of applying them."""
    failures = document_failures(table(spark, root, "documents"), table(spark, root, "labels"))
    return filter_interactions(failures, TEXT_FILTERS)


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn in proportion to how much they resemble the benchmark's texts."""
    return resampled(table(spark, root, "documents"), table(spark, root, "benchmark"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Documents as pieces of training sequences, with a checksum of each piece's tokens. ``tokenizer`` is
    the path of a tokenizer file, by default that of the word tokenizer in the folder ``TOKENIZER_DIR``."""
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packed(table(spark, root, "documents"), path.read_text("utf-8"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
