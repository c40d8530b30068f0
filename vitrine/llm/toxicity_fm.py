"""Toxicity by a factorisation machine over hashed terms.

Terms are a text's distinct words and their first letters, hashed into a fixed number of cells. The
machine learns a weight per cell and a short vector per cell whose products weigh pairs, so an
insult next to a mention of people can count more than both alone. Every cell that occurs in the
sample is fitted; copies of a text count as one. It is fitted in one task on a bounded sample of
distinct labelled texts; every whole text is then scored where it is read."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import if_small, stored
from vitrine.llm.words import PLAIN, blocks, prefix_codes, span_codes, words

SAMPLE_ROWS = 20_000  # distinct labelled texts that the fit sees at most
CELLS = 1 << 20
FACTORS = 4
PREFIX_BYTES = 6
DECISION = 0.3
_STEPS = 80
_RATE = 0.3
_CHANCE = 3  # standard deviations of a slope that count as chance


@dataclass
class Machine:
    bias: float
    weights: np.ndarray  # for every cell its weight and then its vector; zeros where none was seen

    def scores(self, before: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Probabilities of texts from their distinct cells and the number before each text."""
        return _scores(self.bias, self.weights.T, cells, before)[0]


def _sums(values: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive places of ``before``."""
    sums = np.zeros(len(before) - 1)
    some = np.flatnonzero(np.diff(before))
    if len(some):
        sums[some] = np.add.reduceat(values, before[some])
    return sums


def _scores(bias: float, weights: np.ndarray, cells: np.ndarray,
            before: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Probabilities, and for every factor its sum over each text's cells."""
    total, mixed = bias + _sums(weights[0][cells], before), []
    for factor in weights[1:]:
        held = factor[cells]
        mixed.append(_sums(held, before))
        total += (mixed[-1] ** 2 - _sums(held ** 2, before)) / 2
    return 1 / (1 + np.exp(-np.clip(total, -30, 30))), mixed


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of every text's words and word beginnings, and the number before each."""
    w = words(column, PLAIN)
    sums = prefix_codes(w.data)
    begin = span_codes(sums, w.start, np.minimum(w.end, w.start + PREFIX_BYTES))
    codes = np.concatenate([w.code, begin + np.uint64(1)])
    pairs = np.unique(np.concatenate([w.row, w.row]) * CELLS
                      + (codes % np.uint64(CELLS)).astype(np.int64))
    before = np.searchsorted(pairs, np.arange(len(column) + 1) * CELLS)
    return before, (pairs % CELLS).astype(np.int32)


def fitted(before: np.ndarray, cells: np.ndarray, toxic: np.ndarray) -> Machine:
    """The machine for texts given by their distinct cells and labels.

    All cells take part in every step; the first half of the steps moves only the weights, so that
    pairs learn what single terms leave unexplained. What chance alone explains, given the texts that have the
    cell, is taken off each slope, so cells without a bearing on the label end at zero."""
    n, positive = len(toxic), toxic.sum()
    bias = float(np.log((positive + 1) / (n - positive + 1)))
    weights = np.zeros((CELLS, 1 + FACTORS), np.float32)
    if positive in (0, n):
        return Machine(bias, weights)
    seen, place = np.unique(cells, return_inverse=True)
    text = np.repeat(np.arange(n, dtype=np.int32), np.diff(before))[np.argsort(place, kind="stable")]
    starts = np.concatenate([[0], np.cumsum(np.bincount(place))])
    spread = _CHANCE * np.sqrt(positive * (n - positive)) / n
    w = np.random.default_rng(0).normal(0, 0.01, (1 + FACTORS, len(seen)))
    w[0] = 0
    moved, bias_moved = np.full_like(w, 1e-6), 1e-6
    for step in range(_STEPS):
        moving = w[:1] if step < _STEPS // 2 else w
        p, mixed = _scores(bias, moving, place, before)
        wrong = p - toxic
        plain = _sums(wrong[text], starts)
        slopes = [plain, *(_sums((wrong * m)[text], starts) - plain * v
                           for m, v in zip(mixed, moving[1:], strict=True))]
        chance = [np.sqrt(np.diff(starts)), *(np.sqrt(_sums((m ** 2)[text], starts)) for m in mixed)]
        for x, slope, noise, past in zip(moving, slopes, chance, moved):
            past += slope ** 2
            rate = _RATE / np.sqrt(past)
            x -= rate * slope
            x[:] = np.sign(x) * np.maximum(np.abs(x) - rate * spread * noise, 0)
        bias_moved += wrong.sum() ** 2
        bias -= _RATE * wrong.sum() / bias_moved ** 0.5
    weights[seen] = w.T
    return Machine(float(bias), weights)


def _sample(labelled: DataFrame, sample_rows: int) -> DataFrame:
    """(text, toxic) of at most ``sample_rows`` distinct texts, chosen by a hash of the text; the
    highest label of a text's copies counts."""
    coded = labelled.filter("toxic is not null").withColumn("code", F.xxhash64("text"))
    chosen = stored(coded.groupBy("code").agg(F.max("toxic").alias("toxic"))
                    .orderBy("code").limit(sample_rows), "toxic-sample")
    return (coded.select("code", "text").join(F.broadcast(chosen), "code")  # sample_rows at most
            .groupBy("code").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")))


def machine(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Machine:
    """Fit on at most ``sample_rows`` distinct texts of ``labelled`` (text, toxic) in a single
    task."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, found, toxic = ([np.empty(0, np.int64)] for _ in range(3))
        for block in blocks(batches):
            before, cells = _terms(block.column("text"))
            counts.append(np.diff(before))
            found.append(cells)
            toxic.append(block.column("toxic").to_numpy())
        before = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        m = fitted(before, np.concatenate(found).astype(np.int32),
                   np.concatenate(toxic).astype(np.float64))
        seen = np.flatnonzero(m.weights.any(axis=1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array([m.bias]), pa.array([seen.tobytes()]), pa.array([m.weights[seen].tobytes()])],
            ["bias", "cells", "weights"])

    made = (_sample(labelled, sample_rows).coalesce(1).sortWithinPartitions("code")
            .mapInArrow(rows, "bias double, cells binary, weights binary").first())
    weights = np.zeros((CELLS, 1 + FACTORS), np.float32)
    if made is None:
        return Machine(-3.0, weights)
    weights[np.frombuffer(made.cells, np.int32)] = np.frombuffer(
        made.weights, np.float32).reshape(-1, 1 + FACTORS)
    return Machine(made.bias, weights)


def toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score and predicted.

    ``labels`` has doc_id and toxic (0 or 1; the highest counts where a doc_id repeats). Rows whose
    crc32 of doc_id leaves 2 when divided by 4 are held out of the fit. Null and empty texts get the
    score of a text without known terms. Without labels every score is low. Only the text is an
    input of the score."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = stored(labels.filter(~held_out).groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
                   "toxic-labels")
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    model = machine(texts.join(if_small(known), "doc_id").select("text", "toxic"), sample_rows)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sent.value.scores(*_terms(block.column("text"))))],
                ["doc_id", "score"])

    return (texts.mapInArrow(rows, "doc_id long, score double")
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= DECISION).cast("int").alias("predicted")))
