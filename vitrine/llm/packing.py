"""Token sequences of a fixed length, packed from whole documents wherever possible.

A document of a window or more fills windows of its own; what remains of it is a tail shorter than a
window. Tails are counted by length in steps of a 64th of a window. All combinations of at most two
different lengths, with repeats, that fill a window are enumerated, and non-negative least squares says
how often to repeat each so that together they use up the counted tails. The solution has no more
combinations than there are lengths, so rounding it down leaves few tails over.

Tails are a little shorter than their step, which leaves gaps. Some tails of every length are therefore
held back: the greedy last step lines up all tails that are left and cuts them to fill the gaps, then
further windows. Only these tails are ever cut."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm.store import stored
from vitrine.operators.ranking import running_sums

WINDOW = 4096
STEPS = 64
KNOWN_WORDS = 1_000_000  # kept per worker: some 200 MB
_BLANKS = re.compile(rb"[ \t-\r]+")
_MARKS = b'.,;:!?)"'
_SLICE_ROWS = 100_000
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class _WordIds(dict):
    """The ids of words as little-endian 32-bit integers, remembered from one text to the next.

    New words are frequent in a large corpus, so the common kinds take a short way to the same ids:
    marks after a letter are looked up apart, and words of small letters alone need no normalising."""

    def __init__(self, tokenizer: str) -> None:
        loaded = Tokenizer.from_str(tokenizer)
        self.encode, self.split = loaded.encode, loaded.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text, stem = word.decode(), word.rstrip(_MARKS)
        if b"<|" not in word and len(stem) < len(word) and text[:len(stem) - len(word)][-1:].isalpha():
            ids = self[stem] + self[word[len(stem):]]
        else:
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                found = [token.id for token in self.split(word.decode("latin-1").translate(_LETTERS))]
            else:
                found = self.encode(text, add_special_tokens=False).ids
            ids = np.array(found, "<u4").tobytes()
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> _WordIds:
    return _WordIds(tokenizer)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """(doc_id, ids, doc_tokens): each whole text's ids, then ``end_id``, as little-endian 32-bit integers.

    ``tokenizer`` is the JSON text of a byte-level tokenizer that drops white space, reads capitals like
    small letters and splits letters from marks, so that a text's ids are those of its words in turn. Names of special tokens have a case of
    their own, so texts with ``<|`` keep their capitals."""
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = []
                for text in part.column("text").to_pylist():
                    data = (text or "").encode()
                    data = data if b"<|" in data else data.lower()
                    ids.append(b"".join([known[word] for word in _BLANKS.split(data)]) + end)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array([len(i) // 4 for i in ids], pa.int64())], ["doc_id", "ids", "doc_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(rows, "doc_id long, ids binary, doc_tokens long"))


def combinations(steps: int = STEPS) -> np.ndarray:
    """Columns of how many tails of each length 1..steps fill one window, from at most two lengths."""
    found = {(a, steps // a, a, 0) for a in range(1, steps + 1) if steps % a == 0}
    for a in range(1, steps):
        for n in range(1, (steps - 1) // a + 1):
            rest = steps - n * a
            found |= {(a, n, b, rest // b) for b in range(a + 1, rest + 1) if rest % b == 0}
    columns = np.zeros((steps, len(found)))
    for column, (a, n, b, m) in enumerate(sorted(found)):
        columns[a - 1, column] += n
        columns[b - 1, column] += m
    return columns


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, with at most as many positive entries as ``a`` has rows: columns
    enter one at a time where they lower the error most, and leave when they would turn negative."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(10 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            falling = used & (best <= 0)
            if not falling.any():
                break
            part = (x[falling] / np.maximum(x[falling] - best[falling], 1e-300)).min()
            x += part * (best - x)
            used &= x > 1e-9
            x[~used] = 0
        x = best
    return x


def _plan(tails: dict[int, tuple[int, int]], window: int) -> list[tuple[int, int, int, int, int]]:
    """From (tails, tokens) per length in steps: (length, first tail, tails, tails per window, first
    window) of all combinations in use, so that the gaps can be filled with the tails left over."""
    count = np.array([tails.get(s, (0, 0))[0] for s in range(1, STEPS + 1)], float)
    tokens = sum(t for _, t in tails.values())
    if not tokens:
        return []
    full = float(count @ np.arange(1, STEPS + 1)) * window / STEPS
    columns = combinations()
    repeats = np.floor(non_negative_least_squares(columns, count * tokens / full) + 1e-6).astype(int)
    taken, windows, plan = np.zeros(STEPS, int), 0, []
    for column in np.flatnonzero(repeats):
        n, each = int(repeats[column]), columns[:, column].astype(int)
        over = taken + n * each - count  # least squares may ask for more than there are
        n -= max(0, int(np.ceil((over[each > 0] / each[each > 0]).max())))
        for row in np.flatnonzero(each) if n > 0 else ():
            plan.append((int(row) + 1, int(taken[row]), int(n * each[row]), int(each[row]), windows))
        taken += max(n, 0) * each
        windows += max(n, 0)
    return plan


def _overlaps(gaps: DataFrame, tails: DataFrame, window: int) -> DataFrame:
    """Pieces of ``tails`` (row, from, tail, size) that fall into ``gaps`` (sequence_id, used, gap, space),
    both lined up by their first token. No gap or tail exceeds a window, so each touches two stretches of
    the line at most, and a stretch holds a limited number of them."""
    def stretches(df: DataFrame, first: str, size: str) -> DataFrame:
        return df.withColumn("stretch", F.explode(F.expr(
            f"sequence({first} div {window}, ({first} + {size} - 1) div {window})")))

    first, end = F.greatest("gap", "tail"), F.least(F.expr("gap + space"), F.expr("tail + size"))
    return (stretches(gaps, "gap", "space").join(stretches(tails, "tail", "size"), "stretch")
            .filter((first < end) & (F.col("stretch") == F.expr(f"greatest(gap, tail) div {window}")))
            .select("row", (F.col("from") + first - F.col("tail")).alias("start"),
                    (end - first).alias("length"), "sequence_id",
                    (F.col("used") + first - F.col("gap")).alias("offset")))


def packed(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document (doc_id, text): (doc_id, start, length, ids, doc_tokens,
    sequence_id, offset), where ids are the piece's tokens as little-endian 32-bit integers.

    Every token, the ``end_id`` after each text included, lies in exactly one piece, and the pieces of a
    sequence follow each other from offset 0. All sequences are ``window`` long except at most one of
    each smaller power of two, made from the very last tokens. Null and empty texts are one ``end_id``.
    Rows that repeat a doc_id, or have none, are packed each for itself; further columns are ignored."""
    texts = stored(token_ids(docs, tokenizer, end_id)
                   .withColumn("row", F.monotonically_increasing_id()), "tokens")
    sizes = texts.select("row", "doc_tokens", F.expr(f"doc_tokens div {window}").alias("whole"),
                         (F.col("doc_tokens") % window).alias("size"))
    tails = (sizes.filter("size > 0")
             .select("row", (F.col("whole") * window).alias("from"), "size",
                     F.ceil(F.col("size") * STEPS / window).cast("int").alias("steps")))
    plan = _plan({s: (n, t) for s, n, t in
                  tails.groupBy("steps").agg(F.count("row"), F.sum("size")).collect()}, window)
    slots = docs.sparkSession.createDataFrame(
        plan, "steps int, first long, tails long, each long, sequence long")
    place = F.col("position") - 1 - F.col("first")
    dealt = stored(
        running_sums(tails, "size", [F.col("row")], ["steps"], _SLICE_ROWS)
        .withColumnRenamed("steps", "of_steps")
        .join(F.broadcast(slots), (F.col("of_steps") == F.col("steps")) & (place >= 0)
              & (place < F.col("tails")), "left")
        .select("row", "from", "size", (F.col("sequence") + F.floor(place / F.col("each")))
                .alias("sequence_id")), "tails")
    placed = dealt.filter("sequence_id is not null")
    before = F.sum("size").over(Window.partitionBy("sequence_id").orderBy("row")
                                .rowsBetween(Window.unboundedPreceding, -1))
    together = placed.select("row", F.col("from").alias("start"), F.col("size").alias("length"), "sequence_id",
                             F.coalesce(before, F.lit(0)).alias("offset"))

    # The tails left over fill the gaps, then new windows, then smaller powers of two.
    left = dealt.filter("sequence_id is null")
    gaps = (placed.groupBy("sequence_id").agg(F.sum("size").alias("used"))
            .withColumn("space", window - F.col("used")).filter("space > 0"))
    n_left = left.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    n_gaps, n_windows = (gaps.agg(F.coalesce(F.sum("space"), F.lit(0))).first()[0],
                         placed.agg(F.coalesce(F.max("sequence_id") + 1, F.lit(0))).first()[0])
    more = max(0, n_left - n_gaps)
    last = [1 << bit for bit in reversed(range(window.bit_length())) if more % window >> bit & 1]
    added = (docs.sparkSession.range(more // window).select(
        (F.col("id") + n_windows).alias("sequence_id"), F.lit(0).cast("long").alias("used"),
        F.lit(window).cast("long").alias("space"))
        .union(docs.sparkSession.createDataFrame(
            [(n_windows + more // window + i, 0, size) for i, size in enumerate(last)],
            "sequence_id long, used long, space long")))
    n_windows += more // window + len(last)
    line = running_sums(gaps.select("sequence_id", "used", "space").union(added), "space",
                        [F.col("sequence_id")], rows_per_partition=_SLICE_ROWS)
    queue = running_sums(left, "size", [F.col("row")], rows_per_partition=_SLICE_ROWS)
    cut = _overlaps(line.withColumnRenamed("sum_before", "gap").drop("position", "total"),
                    queue.withColumnRenamed("sum_before", "tail").select("row", "from", "size", "tail"), window)

    long = running_sums(sizes.filter("whole > 0"), "whole", [F.col("row")], rows_per_partition=_SLICE_ROWS)
    alone = (long.withColumn("piece", F.explode(F.expr("sequence(0, whole - 1)")))
             .select("row", (F.col("piece") * window).alias("start"), F.lit(window).cast("long").alias("length"),
                     (F.col("sum_before") + F.col("piece") + n_windows).alias("sequence_id"),
                     F.lit(0).cast("long").alias("offset")))
    pieces = together.unionByName(cut).unionByName(alone)
    ids = F.substring("ids", F.col("start").cast("int") * 4 + 1, F.col("length").cast("int") * 4)
    return texts.join(pieces, "row").select(
        "doc_id", "start", "length", ids.alias("ids"), "doc_tokens", "sequence_id", "offset")
