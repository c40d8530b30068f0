"""The corpus pipeline on small made-up rows: repeated and missing ids, equal rows, clashing columns."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, overall string, taken long, row int"


def _text(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


def _row(doc_id, text, source="s"):
    return doc_id, text, "en", source, len(text or ""), "x", 5, 1


def _tables(spark, root, rows):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(
        f"{root}/labels.parquet")
    spark.createDataFrame([(1, _text(900, 30))], "item_id long, text string").write.parquet(
        f"{root}/benchmark.parquet")


def test_one_row_of_each_group_stays_whatever_the_ids(spark, tmp_path):
    copied = _text(1, 80)
    rows = [_row(1, copied), _row(1, copied), _row(7, copied), _row(7, _text(2, 80)), _row(None, copied),
            _row(None, _text(3, 80)), _row(None, None), _row(8, "")]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    assert sorted(texts, key=str) == sorted([copied, _text(2, 80), _text(3, 80), None, ""], key=str)


def test_benchmark_items_go_with_and_without_ids(spark, tmp_path):
    _tables(spark, tmp_path, [])
    leak = f"{_text(4, 50)} {_text(900, 30)} {_text(5, 50)}"
    docs = spark.createDataFrame([_row(3, leak), _row(3, _text(6, 50)), _row(None, leak)], DOCS)
    kept = corpus_pipeline.remove_benchmark_items(spark, docs, str(tmp_path)).collect()
    assert [r.text for r in kept] == [_text(6, 50)]


def test_known_words_in_senseless_order_go(spark, tmp_path):
    words = [f"{word}{i}" for i, word in enumerate(_text(5, 300).split())]
    texts = [" ".join((words * 2)[i * 7:i * 7 + 200]) for i in range(41)]
    senseless = " ".join(words[50:250][::-1])
    rows = [_row(i, text) for i, text in enumerate([*texts, senseless])]
    _tables(spark, tmp_path, rows)
    kept = corpus_pipeline.accept_quality(spark, spark.createDataFrame(rows, DOCS), str(tmp_path))
    assert {r.text for r in kept.collect()} == set(texts)


def test_whole_pipeline(spark, tmp_path):
    rows = [_row(i, _text(10 + i, 60), f"s{i % 3}") for i in range(40)]
    rows += [rows[5], _row(5, _text(99, 60)), _row(None, _text(98, 60))]
    _tables(spark, tmp_path, rows)
    kept = corpus_pipeline.run(spark, str(tmp_path))
    texts = [r.text for r in kept.collect()]
    assert len(texts) == len(set(texts)) and set(texts) <= {r[1] for r in rows}
    assert len(texts) >= 39  # a text far from the trusted ones may go
    assert sorted(kept.columns) == sorted(DOCS.split()[::2])


def test_empty_tables(spark, tmp_path):
    _tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
