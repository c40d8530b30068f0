"""Find benchmark items inside training documents: MinHash containment search, then exact counts.

Test items are short and documents may be very long, so the similarity of whole sets says nothing;
what counts is the share of an item's five-word shingles that a document contains. Shingle codes are
uniformly distributed, and an item's sketch is its smallest codes. Items are partitioned by size;
the sketch of a partition is long enough that a document containing the threshold share of any
item in it must contain a sketch code as well, so the search misses nothing. Documents emit only
codes that some sketch may hold, and every candidate is verified on the whole sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import if_small, stored
from vitrine.llm.words import PLAIN, blocks, distinct_sorted, shingles, signed, words

THRESHOLD = 75  # percent of an item's shingles
FILTER_BITS = 22  # the filter sent to the tasks has 2**22 cells at any benchmark size


def _sets(texts: DataFrame, key: str) -> DataFrame:
    """(key, codes): the distinct shingle codes of every text, ascending as unsigned numbers."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, before = distinct_sorted(*shingles(words(block.column("text"), PLAIN)))
            yield pa.RecordBatch.from_arrays(
                [block.column(key),
                 pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), signed(codes))],
                [key, "codes"])

    return _texts(texts, key).mapInArrow(rows, f"{key} long, codes array<long>")


def _texts(texts: DataFrame, key: str) -> DataFrame:
    return (texts.select(F.col(key).cast("long"), F.col("text").cast("string"))
            .filter(F.col(key).isNotNull()))


def item_sketches(items: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(code, item_id): each item's smallest codes, as many as its size partition asks for."""
    n = F.size("codes")
    partition_top = F.pow(2, F.ceil(F.log2(n)))
    length = (F.floor(partition_top * (100 - threshold) / 100) + 1).cast("int")
    return (items.filter(n > 0)
            .select("item_id", F.explode(F.slice("codes", 1, length)).alias("code")))


def _cells(codes: DataFrame) -> np.ndarray:
    """A fixed number of cells, true where a code of the column may be."""
    cell = F.col("code").bitwiseAND((1 << FILTER_BITS) - 1)
    packed = (codes.select(F.shiftright(cell, 5).alias("at"),
                           F.expr(f"shiftleft(1L, cast(code & 31 as int))").alias("bit"))
              .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas())
    cells = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    cells[packed["at"].to_numpy(np.int64)] = packed["bits"].to_numpy(np.int64).astype(np.uint32)
    return cells


def _hits(docs: DataFrame, cells: np.ndarray) -> DataFrame:
    """(doc_id, code) for the documents' codes that fall into a filled cell."""
    sent = docs.sparkSession.sparkContext.broadcast(cells)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.unpackbits(sent.value.view(np.uint8), bitorder="little").astype(bool)
        for block in blocks(batches):
            codes, before = shingles(words(block.column("text"), PLAIN))
            at = np.flatnonzero(filled[codes & np.uint64(len(filled) - 1)])
            row = np.searchsorted(before, at, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), signed(codes[at])],
                ["doc_id", "code"])

    return _texts(docs, "doc_id").mapInArrow(rows, "doc_id long, code long")


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, item_id, n_item, n_shared, containment) for every document that contains at least
    ``threshold`` percent of a benchmark item's distinct five-word shingles.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Words are runs of letters and
    digits, A-Z as a-z. An item of fewer than five words is one shingle, found only in a document
    of just these words. Empty or null texts match nothing; rows with a null id are left out; rows
    that repeat an id count as one, with the largest share. Further columns are ignored."""
    items = stored(_sets(benchmark, "item_id"), "items")
    sketches = stored(item_sketches(items, threshold), "item-sketches")
    candidates = stored(_hits(docs, _cells(sketches)).join(sketches, "code")
                        .select("doc_id", "item_id").distinct(), "candidates")
    chosen = if_small(stored(candidates.select("doc_id").distinct(), "chosen"))
    whole = _sets(docs.join(chosen, "doc_id", "left_semi"), "doc_id").toDF("doc_id", "held")
    shared = F.size(F.array_intersect("codes", "held"))
    return (candidates.join(whole, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", F.size("codes").alias("n_item"), shared.alias("n_shared"))
            .filter(F.col("n_shared") * 100 >= F.col("n_item") * threshold)
            .groupBy("doc_id", "item_id").agg(F.max("n_item").alias("n_item"),
                                              F.max("n_shared").alias("n_shared"))
            .withColumn("containment", F.col("n_shared") / F.col("n_item")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame,
                         threshold: int = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose doc_id holds a benchmark item; rows without an id stay."""
    found = stored(contaminated(docs, benchmark, threshold).select("doc_id").distinct(), "leaks")
    return docs.join(if_small(found), "doc_id", "left_anti").select(docs.columns)
