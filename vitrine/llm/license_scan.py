"""License notices: fixed phrases, and a set-similarity join of text blocks with notice templates.

Texts are cut into overlapping blocks of words. A block matches a template when it contains at least
the threshold share of the template's distinct words, in any order. The words of all templates are
ordered by how often they occur in the whole corpus, rarest first. A matching block must then have
one of a template's first few words (prefix), enough template words at all (length), and enough of
them from the first common word on (position); only such blocks are compared in full."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.store import stored
from vitrine.llm.words import PLAIN, Words, blocks, prefix_codes, signed, span_codes, words

THRESHOLD = 90  # percent of a template's distinct words
BLOCK_WORDS = 24  # blocks are twice as long and begin every so many words

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
TEMPLATES = {
    "agpl-3": "gnu affero general public license version 3",
    "apache-2": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "cc-by": "creative commons attribution 4 0 international license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "cc-by-sa": "creative commons attribution sharealike 4 0",
    "gpl-3": "licensed under the gnu general public license version 3",
    "lgpl-3": "gnu lesser general public license version 3",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this "
           "software",
    "mpl-2": "subject to the terms of the mozilla public license v 2 0",
    "rights-reserved": "all rights reserved",
}


def _codes(text: str) -> np.ndarray:
    return words(pa.array([text]), PLAIN).code


def word_order(docs: DataFrame, templates: dict[str, str]) -> np.ndarray:
    """Codes of all template words, the rarest in the corpus first."""
    vocabulary = np.unique(np.concatenate([_codes(t) for t in templates.values()]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for block in blocks(batches):
            total += np.bincount(_places(words(block.column("text"), PLAIN).code, vocabulary),
                                 minlength=len(vocabulary) + 1)[:-1]
        yield pa.RecordBatch.from_arrays([signed(vocabulary), pa.array(total)], ["code", "n"])

    counted = (docs.select(F.col("text").cast("string")).mapInArrow(rows, "code long, n long")
               .groupBy("code").agg(F.sum("n").alias("n")).orderBy("n", "code").toPandas())
    return counted["code"].to_numpy(np.int64).view(np.uint64) if len(counted) else vocabulary


def _places(codes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Each code's place in the sorted vocabulary; its length for other words."""
    at = np.searchsorted(vocabulary, codes)
    known = vocabulary[np.minimum(at, len(vocabulary) - 1)] == codes
    return np.where(known, at, len(vocabulary))


def _phrase_starts(w: Words, phrase: np.ndarray) -> np.ndarray:
    """Numbers of the words at which the phrase stands within one row."""
    n = len(phrase)
    if len(w.code) < n:
        return np.empty(0, np.int64)
    last = len(w.code) - n + 1
    fits = w.row[:last] == w.row[n - 1:]
    for place, code in enumerate(phrase):
        fits &= w.code[place:last + place] == code
    return np.flatnonzero(fits)


def _blocks_of(w: Words, ranks: np.ndarray, rare: int) -> dict[int, list[list[int]]]:
    """For each row the blocks with one of the first ``rare`` words: their template words in
    order. ``ranks`` holds each word's place in the order, a high number for other words."""
    found: dict[int, list[list[int]]] = {}
    own = np.arange(len(ranks)) - w.first[w.row]
    seeds = np.flatnonzero(ranks < rare)
    numbers = own[seeds] // BLOCK_WORDS
    starts = {(int(r), int(b)) for r, b in zip(w.row[seeds], numbers, strict=True)}
    starts |= {(r, b - 1) for r, b in starts if b}
    for row, number in sorted(starts):
        begin = int(w.first[row]) + number * BLOCK_WORDS
        held = np.unique(ranks[begin:min(begin + 2 * BLOCK_WORDS, int(w.first[row + 1]))])
        found.setdefault(row, []).append(held[held < np.iinfo(np.int32).max].tolist())
    return found


def license_notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                    phrases: dict[str, str] = PHRASES, threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words; n_base, first_word and last_word (places
    where a phrase stands, and the smallest and largest number of the word it begins with, from 0);
    base_labels of the phrases; labels of phrases and templates together; score, the largest share of
    a template found in a block, 1 with a phrase.

    Words are runs of digits, a-z, A-Z (as a-z) and characters beyond ASCII. Null texts are empty:
    no words, no labels, score 0. Labels are distinct, sorted and joined by commas."""
    order = word_order(docs, templates)
    by_code = np.argsort(order)
    vocabulary = order[by_code]
    rank = np.append(by_code.astype(np.int64), np.iinfo(np.int32).max)
    sought, prefixes = [], 0
    for label, text in templates.items():
        held = np.sort(rank[_places(np.unique(_codes(text)), vocabulary)]).tolist()
        need = -(-len(held) * threshold // 100)
        prefixes = max(prefixes, held[len(held) - need] + 1)
        sought.append((label, held, need))
    spoken = [(label, _codes(phrase)) for phrase, label in phrases.items()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            w = words(block.column("text"), PLAIN)
            n = block.num_rows
            starts = [_phrase_starts(w, codes) for _, codes in spoken]
            labels: list[set[str]] = [set() for _ in range(n)]
            for (label, _), at in zip(spoken, starts, strict=True):
                for row in np.unique(w.row[at]).tolist():
                    labels[row].add(label)
            every = np.sort(np.concatenate(starts))
            row = w.row[every]
            places = np.bincount(row, minlength=n)
            first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
            last[row] = every - w.first[row]
            first[row[::-1]] = (every - w.first[row])[::-1]
            near = _blocks_of(w, rank[_places(w.code, vocabulary)], prefixes)
            text = span_codes(prefix_codes(w.data), w.offsets[:-1], w.offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), signed(text), pa.array(np.diff(w.first)),
                 pa.array(places), pa.array(first, mask=places == 0),
                 pa.array(last, mask=places == 0),
                 pa.array([sorted(x) for x in labels], pa.list_(pa.string())),
                 pa.array([near.get(r, []) for r in range(n)], pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "text_code", "n_words", "n_base", "first_word", "last_word", "base",
                 "blocks"])

    read = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id long, text_code long, n_words long, n_base long, first_word long, "
              "last_word long, base array<string>, blocks array<array<int>>"), "license-blocks")
    found = _template_matches(read, sought)
    labels = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return (read.join(found, "text_code", "left")
            .select("doc_id", "n_words", "n_base", "first_word", "last_word",
                    F.array_join("base", ",").alias("base_labels"),
                    F.array_join(labels, ",").alias("labels"),
                    F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
                    .alias("score")))


def _template_matches(read: DataFrame, sought: list[tuple[str, list[int], int]]) -> DataFrame:
    """(text_code, found, share): the join of blocks and templates on rare words, filtered by length
    and position and then compared in full."""
    spark = read.sparkSession
    prefix = spark.createDataFrame(
        [(word, place, label, held, need) for label, held, need in sought
         for place, word in enumerate(held[:len(held) - need + 1])],
        "word int, place int, label string, template array<int>, need int")
    blocks_ = (read.filter(F.size("blocks") > 0).select("text_code", F.explode("blocks").alias("block"))
               .distinct())
    common = F.size(F.array_intersect("template", "block"))
    return (blocks_.select("text_code", "block", F.posexplode("block").alias("at", "word"))
            .join(F.broadcast(prefix), "word")  # a few words of each template
            .filter(F.size("block") >= F.col("need"))
            .filter(F.least(F.size("template") - F.col("place"), F.size("block") - F.col("at"))
                    >= F.col("need"))
            .withColumn("common", common).filter("common >= need")
            .groupBy("text_code").agg(F.collect_set("label").alias("found"),
                                      F.max(F.col("common") / F.size("template")).alias("share")))
