"""Filter audit, importance resampling and packing against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import filter_audit, importance_resampling, packing

DOCS = "doc_id long, text string, source string, part string, n long, row long"


def _text(seed, n, letters="abcdefghij"):
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(1, 7))) for _ in range(n))


def _odd_rows():
    """Copies, repeated rows and ids, nulls, empty and very long texts. Made up for the test."""
    texts = [_text(i, 12 * i, "abcXY"[: 3 + i % 3]) for i in range(30)]
    texts += [texts[20]] * 25 + [texts[29] + " #x", "a b " * 300, "ÄÖ é ü A1-b2", None, "", " \n "]
    texts += [_text(77, 6000)]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    rows += [rows[20], rows[25], (20, "other text", "s1"), (None, texts[20], "s1"), (None, None, "")]
    return [(*r, "x", 1, 2) for r in rows]


def _failed(rows, at):
    doc_id, text = rows[at][0], rows[at][1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc_id is not None and any(
        r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)
    return {name for name, fails in zip("ABCDE", (
        len(words) < 200, 100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 2 * len(text), re.search("[#$%&*|]", text), copy),
        strict=True) if fails}


def test_filter_interactions_equal_applying_every_order(spark):
    rows = _odd_rows()
    marks = [(20, 1, None), (20, 0, 1), (21, 1, 0), (3, 1, 1), (31, 1, 0), (None, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    good, toxic = {20, 21, 3, 31}, {20, 3}
    failures = filter_audit.document_failures(spark.createDataFrame(rows, DOCS), labels)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in
           filter_audit.filter_interactions(failures, "ABCDE").collect()}
    parts = defaultdict(list)
    for i, row in enumerate(rows):
        parts[row[2] or ""].append((row[0], _failed(rows, i)))
    want, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                out = [d for d in left if name in d[1]]
                redundant = sum(name in fails for _, fails in docs) - len(out)
                left = [d for d in left if name not in d[1]]
                shapley[part, name] += len(out)
                want[part, "".join(order), step] = (
                    len(left), len(out), redundant, sum(fails == {name} for _, fails in docs),
                    sum(i in good for i, _ in out), sum(i in toxic for i, _ in out))
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


@pytest.mark.parametrize("n", [1, 3, 6])
def test_lattice_paths_cover_all_orders(n):
    edges = filter_audit.lattice_edges(n)
    for step in range(n):
        assert sum(o for before, _, o in edges if before.bit_count() == step) == math.factorial(n)


def _runs(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                   re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(w), [" ".join(w[i:i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1)]


def _resampled(rows, target, percent, buckets=10_000):
    count = [Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in _runs(t)[1])
             for texts in ([r[1] for r in rows], target)]
    total = [c.total() + buckets for c in count]
    out = []
    for doc_id, text, *_ in rows:
        n, runs = _runs(text)
        weight = 0
        for run in runs:
            b = zlib.crc32(run.encode()) % buckets
            weight += math.floor(1000 * math.log(
                (count[1][b] + 1) * total[0] / ((count[0][b] + 1) * total[1])))
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((n >= 20, doc_id, len(runs), weight, weight + noise))
    drawn = sorted((r for r in out if r[0]),
                   key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    drawn = drawn[:percent * len(drawn) // 100]
    rest = list(out)
    for r in drawn:
        rest.remove(r)
    return Counter([(*r[1:], i) for i, r in enumerate(drawn, 1)] + [(*r[1:], None) for r in rest])


@pytest.mark.parametrize("percent", [0, 1, 5, 40, 100])
def test_draw_equals_sorting_all_scores(spark, percent):
    rows = _odd_rows() + [(1000 + i, _text(i, 15 + i % 30), "s", "x", 1, 2) for i in range(300)]
    target = [_text(i, 40) for i in range(20, 26)] + [None, ""]
    got = importance_resampling.resampled(
        spark.createDataFrame(rows, DOCS),
        spark.createDataFrame([(t,) for t in target], "text string"), percent, sorted_values=7)
    assert Counter(tuple(r) for r in got.collect()) == _resampled(rows, target, percent)


@pytest.mark.parametrize("values", [[5] * 400 + [7] * 90, list(range(1000)), [-3, 2, 2], [i // 9 for i in range(999)]])
def test_kth_highest_equals_sorting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for k in {1, 2, len(values) // 3, len(values)}:
        value = sorted(values, reverse=True)[k - 1]
        assert importance_resampling.kth_highest(df, "v", k, sorted_values=5) == (
            value, sum(v > value for v in values))


def test_least_squares_is_optimal():
    r = np.random.default_rng(1)
    a, b = packing.combinations(16), r.integers(0, 50, 16).astype(float)
    assert (a.T @ np.arange(1, 17) == 16).all()
    x = packing.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)  # optimal: no column can lower the error
    assert (x >= 0).all() and slope.min() > -1e-6 and np.abs(slope[x > 0]).max() < 1e-6


def _check_packing(spark, rows, window):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        pieces = packing.packed(spark.createDataFrame(rows, DOCS), file.read(), 2, window).collect()
    want = Counter((r[0], tuple(tokenizer.encode(r[1] or "", add_special_tokens=False).ids) + (2,))
                   for r in rows)
    sequences = defaultdict(list)
    found, open_rows = Counter(), defaultdict(list)
    for p in sorted(pieces, key=lambda p: p.start):
        ids = tuple(np.frombuffer(p.ids, "<u4").tolist())
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        open_rows[p.doc_id, p.doc_tokens].append((p.start, ids))
    for (doc_id, n), parts in open_rows.items():  # rows that share id and size are put together by text
        texts = [ids for (i, ids), k in want.items() for _ in range(k) if i == doc_id and len(ids) == n]
        assert sum(len(ids) for _, ids in parts) == n * len(texts)
        assert all(any(t[start:start + len(ids)] == ids for t in texts) for start, ids in parts)
        found[doc_id] += len(texts)
    assert found == Counter(r[0] for r in rows)
    lengths = Counter()
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        lengths[at] += 1
    assert all(n == window or (n.bit_count() == 1 and k == 1) for n, k in lengths.items())
    return pieces


def test_packing_keeps_every_token_once(spark, monkeypatch):
    rows = _odd_rows() + [(2000 + i, _text(i, 3 + i % 40), "s", "x", 1, 2) for i in range(500)]
    rows += [(3000, "<|endoftext|> It's A.\u0085b, <|ENDOFTEXT|>\x1cC 's é, e\u0301. Σας, don't; ½. a»). x.) 'll. ß! ... .. (a).", "s", "x", 1, 2)]
    monkeypatch.setattr(packing, "_SLICE_ROWS", 100)
    pieces = _check_packing(spark, rows, 256)
    cut = sum(p.length < min(256, p.doc_tokens - p.start // 256 * 256) for p in pieces)
    assert cut < 0.3 * len(pieces)  # tails of every length are held back to fill gaps


@pytest.mark.parametrize("texts", [[], [None], ["a"] * 3, [_text(5, 300)] * 40])
def test_packing_of_few_and_equal_documents(spark, texts):
    _check_packing(spark, [(i, t, "s", "x", 1, 2) for i, t in enumerate(texts)], 128)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failures = filter_audit.document_failures(docs, labels)
    assert filter_audit.filter_interactions(failures, "ABCDE").count() == 0
    assert importance_resampling.resampled(docs, docs).count() == 0
