"""The training-data operators against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import (decontamination, embedding_dedup, fixity, jaccard_links, license_scan,
                         line_dedup, source_mix, toxicity_fm, url_trust)

DOCS = "doc_id long, text string, lang string, source string, node string"


def _text(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


def _docs(spark, texts, ids=None):
    """Rows with a column whose name operators use inside."""
    return spark.createDataFrame(
        [(i, t, "en" if k % 2 else None, f"s{k % 6}", "x")
         for k, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))], DOCS)


def _set(text):
    w = [x for x in re.split("[\x20\x09-\x0D]+", (text or "").lower()) if x]
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _odd_texts():
    base = [_text(i, 5 + 17 * i) for i in range(14)]
    near = [t.replace(t.split()[3], "changed", 1) for t in base for _ in range(2)]
    passage = _text(99, 40)
    shared = [f"{_text(1000 + i, 50)} {passage}" for i in range(40)]
    return [*base, *near, *shared, None, "", "  \n ", "a b", "A  b", "a b c", _text(5, 4000)]


def _groups(texts, alike):
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(i, j) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups_equal_brute_force(spark):
    texts = _odd_texts()
    sets = [_set(t) for t in texts]
    want = _groups(texts, lambda i, j: bool(sets[i]) and bool(sets[j]) and
                   100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]))
    got = {r.doc_id: r for r in
           jaccard_links.near_duplicate_groups(_docs(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_crowded_words_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_links, "TILE_ROWS", 4)
    test_near_duplicate_groups_equal_brute_force(spark)


def test_links_missed_by_the_closest_pairs_are_found(spark, monkeypatch):
    monkeypatch.setattr(jaccard_links, "_closest_in_crowds",
                        lambda crowds, threshold: crowds.selectExpr("set_id a", "set_id b").limit(0))
    monkeypatch.setattr(jaccard_links, "TILE_ROWS", 4)
    test_near_duplicate_groups_equal_brute_force(spark)


def test_a_chain_of_near_copies_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard_links, "_closest_in_crowds",
                        lambda crowds, threshold: crowds.selectExpr("set_id a", "set_id b").limit(0))
    words, texts = _text(7, 200).split(), []
    for i in range(24):  # each has one more word changed; only neighbours are alike
        words[i * 8 + 3] = f"changed{i}"
        texts.append(" ".join(words))
    got = jaccard_links.near_duplicate_groups(_docs(spark, texts)).collect()
    assert {r.component_id for r in got} == {0}


def test_a_document_without_id_links_two_others(spark):
    first = _text(7, 100).split()
    middle = [*first[:20], "changed", *first[21:60], "changed", *first[61:]]
    last = [*middle[:40], "changed", *middle[41:80], "changed", *middle[81:]]
    docs = _docs(spark, [" ".join(t) for t in (first, middle, last)], [1, None, 3])
    got = jaccard_links.near_duplicate_groups(docs).collect()
    assert [r.component_id for r in got] == [1, 1, 1]


def test_benchmark_items_are_found_inside_long_texts(spark):
    items = [_text(500 + i, 8 + 9 * i) for i in range(6)]
    cut = " ".join(items[4].split()[:-6])
    docs = [f"{_text(i, 900)} {item.upper()}, {_text(i + 50, 300)}" for i, item in enumerate(items)]
    docs += [f"{_text(70, 80)} {cut}", _text(71, 500), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "a b")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in
           decontamination.contaminated(_docs(spark, docs), benchmark).collect()}
    assert got == {(i, i) for i in range(6)} | {(6, 4)}
    clean = decontamination.without_contaminated(_docs(spark, docs), benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [7, 8, 9]


def test_vector_links_equal_double_precision(spark):
    r = np.random.default_rng(3)
    base = r.normal(size=(30, 16))
    rows = [*base, *(base + r.normal(size=base.shape) * 0.12), *(base[0] for _ in range(5))]
    data = [(i, x.tolist(), int(i % 2)) for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16]
    data += [(100 + i, x, 0) for i, x in enumerate(odd)] + [(110, rows[0].tolist(), None)]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    x = np.array([d[1] for d in data[:len(rows)]])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.arange(len(rows)) % 2
    links = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(links, False)
    group = _groups(rows, lambda i, j: links[i, j])
    got = {v.vec_id: v for v in
           embedding_dedup.near_duplicate_vectors(df, tile_rows=7).collect()}
    assert links.any() and len(got) == len(data)
    for i, count in enumerate(links.sum(axis=1)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (count, group[i], group[i] == i)
    assert all(got[i].n_links == 0 and got[i].kept for i in got if i >= 100)


def test_shared_lines_stay_in_one_document(spark):
    line = "this line is on every site"
    texts = [f"{_text(i, 9)}\n{line} \n{_text(i + 99, 9)}" for i in range(12)] + [None, "", line]
    out = {r.doc_id: r for r in line_dedup.without_shared_lines(_docs(spark, texts)).collect()}
    assert [i for i in out if line in (out[i].text or "")] == [0]
    assert out[3].text == texts[3].replace(f"\n{line} ", "") and out[3].lines_removed == 1
    assert out[12].text is None and out[13].text == "" and out[14].text == ""
    few = line_dedup.without_shared_lines(_docs(spark, texts), min_sites=7)
    assert few.agg(F.sum("lines_removed")).first()[0] == 0


def test_short_shared_lines_go_and_blank_ones_stay(spark):
    texts = [f"{_text(i, 9)}\n\nShare\nRead more \n{_text(i + 99, 9)}" for i in range(12)]
    out = {r.doc_id: r for r in line_dedup.without_shared_lines(_docs(spark, texts)).collect()}
    assert out[0].text == texts[0]
    assert all(out[i].text == f"{_text(i, 9)}\n\n{_text(i + 99, 9)}" for i in range(1, 12))


def test_shared_lines_equal_brute_force(spark):
    dice = random.Random(5)
    pool = [f"{word} {'again ' * (n % 3)}" for n, word in enumerate("home about é 7 legal terms help".split())]
    rows = []
    for i in range(90):
        lines = [dice.choice(pool) + dice.choice(["", "\r", "\t "]) for _ in range(dice.randrange(3))]
        lines += ["function f() {", "  }", "", f"own line {i}"]
        dice.shuffle(lines)
        rows.append((i, "\n".join(lines), None if i % 10 == 0 else f"site{dice.randrange(3 + i % 5)}"))
    sites, keeper = {}, {}
    for i, text, site in rows:
        for line in {x.strip() for x in text.split("\n")}:
            sites.setdefault(line, set()).update({site} - {None})
            keeper.setdefault(line, i)

    def stays(i, line):
        return not any(map(str.isalnum, line)) or len(sites[line]) < 5 or keeper[line] == i
    got = {r.doc_id: r for r in line_dedup.without_shared_lines(
        spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING")).collect()}
    for i, text, _ in rows:
        lines = text.split("\n")
        kept = [line for line in lines if stays(i, line.strip())]
        assert (got[i].text, got[i].lines_removed) == ("\n".join(kept), len(lines) - len(kept))
    assert sum(r.lines_removed for r in got.values()) > 90


def test_toxicity_on_held_out_rows(spark):
    # The insult is made up for the test.
    texts = [_text(i, 40) + (" blorkface " if i % 4 == 0 else " ") + _text(i + 999, 20)
             for i in range(400)] + [None, ""]
    docs = _docs(spark, texts)
    labels = docs.select("doc_id", F.coalesce(F.col("text").contains("blorkface"), F.lit(False))
                         .cast("int").alias("toxic"))
    got = toxicity_fm.toxicity(docs, labels).collect()
    held_out = [r for r in got if r.held_out]
    assert len(held_out) > 50 and len(got) == 402
    assert all(r.predicted == (r.doc_id % 4 == 0 and r.doc_id < 400) for r in held_out)


def test_toxicity_of_word_pairs_beside_a_much_copied_text(spark):
    # Made up for the test: toxic texts have exactly one of two words, so no word tells alone.
    texts = [" ".join([_text(i, 12), *["leftish"] * (i // 2 % 2), *["rightish"] * (i // 4 % 2)])
             for i in range(1600)] + [_text(5000, 600)] * 800
    docs = _docs(spark, texts)
    toxic = [int(i < 1600 and i // 2 % 2 != i // 4 % 2) for i in range(len(texts))]
    labels = spark.createDataFrame([*enumerate(toxic)], "doc_id long, toxic int")
    scores = {0: [], 1: []}
    for r in toxicity_fm.toxicity(docs, labels).filter("held_out").collect():
        scores[toxic[r.doc_id]].append(r.score)
    assert min(scores[1]) > max(scores[0])


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://b.net/x#y", "b.net", "/x", "net/", "block"),
    ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"),
    ("no address", "", "", None, "allow"), (None, "", "", None, "allow")])
def test_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, None)], "page_id long, url string, html string")
    r = url_trust.url_verdicts(pages).first()
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/", ""), (2, "http://linker.info/", '<a href="http://bad.net/x">'),
        (3, "http://good.org/fr/", '<a href="//friend.info/">'), (4, "http://friend.info/", "")],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_trust.url_verdicts(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_distrust_reaches_hosts_far_below_their_domain(spark):
    pages = spark.createDataFrame([
        (1, "http://a.b.c.d.e.shop.info/", ""), (2, "http://bad.net/", '<a href="//x.info/">'),
        (3, "http://shop.info/", '<a href="http://bad.net/">')],
        "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in url_trust.url_verdicts(pages).collect()}
    assert got == {1: "block", 2: "block", 3: "block"}


def test_license_phrases_and_templates(spark):
    texts = ["Released under the MIT License. Again: under the mit license", None, "",
             "x y\nlicensed, under the GNU General\nPublic License (version 3)", "the license of mit"]
    got = {r.doc_id: r for r in license_scan.license_notices(_docs(spark, texts)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (10, 2, 1, 6)
    assert got[0].base_labels == got[0].labels == "mit"
    assert (got[3].base_labels, got[3].labels, got[3].score) == ("", "gpl-3", 1.0)
    assert [(got[i].n_words, got[i].labels, got[i].score) for i in (1, 2)] == [(0, "", 0.0)] * 2


def test_mix_takes_each_target(spark):
    texts = [_text(i, 3 + i % 40) for i in range(300)] + [None, "", _text(7, 3000)]
    rows = [(i, t, None if i % 7 == 0 else "hot" if i % 3 else f"s{i % 5}")
            for i, t in enumerate(texts)]
    got = source_mix.mixed(spark.createDataFrame(rows, "doc_id long, text string, source string"),
                           block_words=16).toPandas()
    got["source"] = got["doc_id"].map(lambda i: rows[i][2] or "null")
    assert (got["taken"] <= 3 * got["size"]).all() and (got["taken"] >= 0).all()
    for _, g in got.groupby("source"):
        assert abs(g["taken"].sum() - g["target"].iloc[0]) <= 1
        assert g["source_size"].iloc[0] == g["size"].sum()
    targets = got.groupby("source")["target"].first()
    assert abs(targets.sum() - got["size"].sum()) < 1e-6


def test_fixity_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "x" * (i * 37 % 900)) for i in range(900)]
                                  + [(None, "u", "h"), (901, None, None)],
                                  "page_id long, url string, html string")
    records = fixity.warc_records(pages, file_pages=300)
    assert fixity.fixity_audit(records, records).count() == 0
    body = F.when(F.pmod("offset", F.lit(7)) == 1, F.lit(b"?")).otherwise(F.col("record"))
    other = records.filter("offset % 11 != 1").withColumn("record", body)
    got = {(r.file, r.offset): r.state for r in fixity.fixity_audit(records, other).collect()}
    want = {(r.file, r.offset): "missing" if r.offset % 11 == 1 else "changed"
            for r in records.select("file", "offset").collect()
            if r.offset % 11 == 1 or r.offset % 7 == 1}
    assert got == want
