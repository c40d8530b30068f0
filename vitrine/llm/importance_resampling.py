"""Documents drawn in proportion to how much they resemble a target, by hashed word runs.

Runs of one to three words are hashed into buckets. A bucket's gain is the log-ratio of its share in the
target to its share in all documents, so the sum of gains over a document's runs is the logarithm of its
importance weight. Adding Gumbel noise and keeping the highest sums draws without replacement in
proportion to the weights.

The draw needs the k-th highest of all scores. A quantile sketch names a narrow bracket for it; exact
counts of the scores beyond the bracket prove that the k-th one is inside, or widen it; only what lies
inside is sorted. Scores are whole numbers and ties are common, so the last score's documents are cut
by doc_id in the same way."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import stored
from vitrine.llm.words import PLAIN, blocks, words
from vitrine.operators.ranking import running_sums

BUCKETS = 10_000
RUN_WORDS = 3
SORTED_VALUES = 1_000_000  # distinct values of a bracket that one task sorts
_SKETCH = 10_000  # accuracy of the quantile sketch: ranks are off by at most 1/10,000 of the rows


def _zero_byte_tables() -> list[np.ndarray]:
    """Tables that carry a CRC-32 over 1, 2, 4, ... zero bytes, one lookup for each of its four bytes."""
    byte = np.arange(256, dtype=np.uint32)
    crc = byte.copy()
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(0xEDB88320), crc >> 1)
    tables = [np.stack([crc, byte, byte << 8, byte << 16])]
    while len(tables) < 32:
        tables.append(_carried(tables[-1], tables[-1]))
    return tables


def _carried(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255]
            ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


_ZERO_BYTES = _zero_byte_tables()
_SPACE = np.uint32(zlib.crc32(b" "))


def _joined(before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts joined by a blank, from their own and the second one's length in bytes."""
    crc = _carried(_ZERO_BYTES[0], before) ^ _SPACE
    for power in range(int(length.max(initial=0)).bit_length()):
        crc = np.where(length >> power & 1, _carried(_ZERO_BYTES[power], crc), crc)
    return crc ^ after


def run_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of one to three words in a column of texts, the row of each run, and the
    number of words in each row. A run's text is its words in lower case (A-Z), joined by one blank."""
    w = words(column, PLAIN)
    data = w.data.tobytes().lower()  # of bytes, only A-Z change
    _, first, same = np.unique(w.code, return_index=True, return_inverse=True)
    word = np.fromiter((zlib.crc32(data[a:b]) for a, b in zip(w.start[first], w.end[first], strict=True)),
                       np.uint32, len(first))[same]
    length = w.end - w.start
    runs, rows, crc = [word], [w.row], word
    for more in range(1, RUN_WORDS):
        inside = w.row[more:] == w.row[:len(w.row) - more]
        crc = _joined(crc[:len(crc) - 1], word[more:], length[more:]) if len(crc) else crc
        runs.append(crc[inside])
        rows.append(w.row[more:][inside])
    return np.concatenate(runs), np.concatenate(rows), np.diff(w.first)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(buckets, np.int64)
        for block in blocks(batches):
            count += np.bincount(run_codes(block.column("text"))[0] % buckets, minlength=buckets)
        filled = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(count[filled])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in (texts.select(F.col("text").cast("string"))
                      .mapInArrow(rows, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # one row per bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's share in the target to that in the documents, with one
    more run in every bucket of both, rounded down."""
    s, t = int(documents.sum()) + len(documents), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t)))
                     for a, b in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            codes, row, n_words = run_codes(block.column("text"))
            features = np.bincount(row, minlength=block.num_rows)
            # Sums of whole numbers are exact in doubles up to 2**53.
            weight = np.bincount(row, gains[codes % len(gains)], block.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(n_words), pa.array(features), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(rows, "doc_id long, n_words long, n_features long, weight long"))


def kth_highest(df: DataFrame, value: str, k: int, sorted_values: int = SORTED_VALUES) -> tuple[int, int]:
    """The k-th highest whole number of a column without nulls, and how many rows exceed it."""
    inside, above = df.select(value), 0  # rows of the bracket, and the number of rows beyond it
    rows, margin, v = inside.count(), 2 / _SKETCH, F.col(value)
    if not 1 <= k <= rows:
        raise ValueError(f"no value of rank {k} among {rows}")
    while True:
        place = 1 - (k - above) / rows
        low, high = inside.agg(F.percentile_approx(
            value, [max(0.0, place - margin), min(1.0, place + margin)], _SKETCH)).first()[0]
        beyond, within, different = inside.agg(
            F.count_if(v > high), F.count_if(v.between(low, high)),
            F.approx_count_distinct(F.when(v.between(low, high), v))).first()
        if not above + beyond < k <= above + beyond + within:
            margin *= 4  # the sketch was off: at full width the bracket holds every row
            continue
        above += beyond
        if low == high:
            return low, above
        inside = inside.filter(v.between(low, high))
        if different <= sorted_values or within == rows:
            break
        rows = within
    so_far = Window.orderBy(v.desc()).rowsBetween(Window.unboundedPreceding, 0)
    found = (inside.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("upto", F.sum("n").over(so_far))
             .filter(F.col("upto") >= k - above).orderBy("upto").first())
    return found[value], above + found["upto"] - found["n"]


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
              buckets: int = BUCKETS, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """One row per document (doc_id, text): (doc_id, n_features, weight, score, rank). Of the documents with
    at least ``min_words`` words, ``percent`` percent are drawn, towards the texts of ``target`` (text);
    they have a rank from 1 on, the others null.

    Words are runs of ASCII digits, letters and everything beyond ASCII; A-Z count as a-z. Null and
    empty texts have no features and weight 0. Equal scores go by the smaller doc_id. A null doc_id has
    the noise of an empty one and comes last among equals; rows that repeat a doc_id are drawn each for
    itself. In an empty target all buckets have equal shares. Further columns are ignored."""
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    noise = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(
        F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(weights(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(noise)))), "scores")
    eligible = scored.filter(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    cutoff, above = kth_highest(eligible, "score", drawn, sorted_values)
    last = F.coalesce(-F.col("doc_id"), F.lit(-2**63))  # higher for smaller ids, lowest for null
    ties = eligible.filter(F.col("score") == cutoff).select(last.alias("last"))
    last_id, _ = kth_highest(ties, "last", drawn - above, sorted_values)
    enough = F.col("n_words") >= min_words
    high = enough & ((F.col("score") > cutoff) | ((F.col("score") == cutoff) & (last >= last_id)))
    # Rows alike in score and doc_id may pass together, so the rank decides again.
    ranked = running_sums(scored.filter(high), "n_words",
                          [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight")])
    rank = F.when(F.col("position") <= drawn, F.col("position").cast("long"))
    return (ranked.select(*shown, rank.alias("rank"))
            .union(scored.filter(~high).select(*shown, F.lit(None).cast("long"))))
