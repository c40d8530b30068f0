"""Exact Jaccard join of documents over word shingles, by parity sketches.

A document's shingles are dealt by hash into the words of a sketch, and the codes that fall into one
word are XORed together. A shingle that only one of two documents holds changes one word at most, so
the number of differing words never exceeds the symmetric difference D of the two sets. For a
similarity of at least t, D is at most (1 - t) times the larger set; with more than D non-empty
words, two linked documents must therefore agree on one (pigeonhole), and an equality join on the
words finds them.

* Size bands: a document takes the word count of its size band, and also that of the band below when
  a smaller partner may lie there.
* If so many shingles share words that D or fewer words are non-empty, the document also deals them
  over four times as many words, until more than D are non-empty: the guarantee holds for every set.
* Very large sets are sketched over a slice of all possible shingles, the same slice for the whole
  band. D then holds up to a margin of seven standard deviations: under 1e-8 for a linked pair.
* Words agree in as many places as there are non-empty ones beyond D. A document can therefore leave
  that many less one, and it leaves those that most documents have: a passage repeated in very many
  documents brings none of them together.

Candidates are first compared on one-bit-per-shingle parity sketches, whose Hamming distance is a
lower bound of the symmetric difference too, and the rest on their whole sets. Documents with equal
sets are one node throughout. Sets that agree on a word are all first compared with one of them, then
each with its closest ones, and last all that are still in different components; only links that join
components leave that last comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from vitrine.llm.components import components
from vitrine.llm.store import if_small, stored
from vitrine.llm.words import (blocks, distinct_sorted, mix, shingles, signed, words)

THRESHOLD = 75  # percent
BAND_RATIO = 1.6
SKETCHED_SHINGLES = 1024
WORDS_PER_DIFFERENCE = 1.8  # more words can be left, and more are stored
TILE_ROWS = 1024
_TAG_BITS = 10  # of a word's code: size band and refinement


def _band_tops(largest: int, threshold: int) -> list[int]:
    """Upper sizes of the bands; every set that can be alike with one of the first band's is in it."""
    tops = [4]
    while tops[-1] < largest:
        tops.append(int(tops[-1] * BAND_RATIO) + 1)
    return tops


def _set_words(codes: np.ndarray, threshold: int) -> list[tuple[int, int, np.ndarray]]:
    """For one set of shingle codes: (tag, spare, word codes) for each size band it takes part in.
    ``spare`` is how many of the words it can leave and still be found through the others."""
    n, found = len(codes), []
    tops = _band_tops(n, threshold)
    for band in {len(tops) - 1, len(tops) - 2} - {-1}:
        top = tops[band]
        if n * threshold > top * 100:
            continue  # no set of this band is large enough
        differing, kept = top * (100 - threshold) / threshold, codes
        if top > SKETCHED_SHINGLES:
            share = SKETCHED_SHINGLES / top
            kept = codes[mix(codes + np.uint64(band)) < np.uint64(int(share * 2**64))]
            differing = differing * share + 7 * (differing * share) ** 0.5
        differing, dealt = int(differing), mix(kept ^ np.uint64(0x5851F42D4C957F2D))
        width = int(WORDS_PER_DIFFERENCE * differing) + 8
        for refinement in range(16):
            place = (dealt % np.uint64(width)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            begin = np.flatnonzero(np.diff(place[order], prepend=-1))
            tag = band * 16 + refinement
            if len(begin):
                word = np.bitwise_xor.reduceat(kept[order], begin)
                word = mix(word + mix(place[order][begin].astype(np.uint64) + np.uint64(width)))
                found.append((tag, len(begin) - differing - 1,
                              (word >> np.uint64(_TAG_BITS) << np.uint64(_TAG_BITS))
                              | np.uint64(tag)))
            if len(begin) > differing or len(begin) == len(kept):
                break
            width *= 4
    return found


def _parity_bits(codes: np.ndarray) -> bytes:
    """One bit flipped for each shingle; as many bits as shingles, rounded up to a power of two."""
    bits = 1 << max(9, int(len(codes) - 1).bit_length())
    parity = np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(parity.astype(np.uint8)).tobytes()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for block in blocks(batches):
        codes, before = distinct_sorted(*shingles(words(block.column("text"))))
        yield block, codes, before


def _set_ids(codes: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One code for each row's whole set; 0 for an empty one."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes ^ np.uint64(0xD6E8FEB86659FD93)), out=sums[1:])
    size = np.diff(before)
    ids = mix(sums[before[1:]] - sums[before[:-1]] + size.astype(np.uint64))
    return np.where(size > 0, ids | np.uint64(1), np.uint64(0))


def document_sets(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(doc_id, set_id, n_shingles, parity, spares) for every row; set_id is null without shingles."""
    spare = pa.list_(pa.struct([("tag", pa.int32()), ("spare", pa.int32())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, codes, before in _sets(batches):
            ids = _set_ids(codes, before)
            each = [codes[a:b] for a, b in zip(before[:-1], before[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(ids.view(np.int64), mask=ids == 0),
                 pa.array(np.diff(before)), pa.array([_parity_bits(c) for c in each], pa.binary()),
                 pa.array([[{"tag": tag, "spare": n} for tag, n, _ in _set_words(c, threshold)]
                           for c in each], spare)],
                ["doc_id", "set_id", "n_shingles", "parity", "spares"])

    return _texts(docs).mapInArrow(rows, "doc_id long, set_id long, n_shingles long, "
                                         "parity binary, spares array<struct<tag int, spare int>>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _word_rows(docs: DataFrame, threshold: int) -> DataFrame:
    """(word, set_id): the sketch words of every distinct set, once for each task that reads it."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for _, codes, before in _sets(batches):
            out, owners = [], []
            for row, set_id in enumerate(_set_ids(codes, before).tolist()):
                if set_id and set_id not in seen:
                    seen.add(set_id)
                    for _, _, word in _set_words(codes[before[row]:before[row + 1]], threshold):
                        out.append(word)
                        owners.append(np.full(len(word), set_id, np.uint64))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [signed(np.concatenate(out)), signed(np.concatenate(owners))],
                    ["word", "set_id"])

    return _texts(docs).mapInArrow(rows, "word long, set_id long")


def _shared_words(word_rows: DataFrame) -> DataFrame:
    """The rows of words that several sets have. Sorted rows stream through; a word's rows may
    continue in the next batch, so the last row is held back and its word remembered."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 2), np.int64)
        held_shared = False
        for batch in batches:
            new = np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
            every = np.concatenate([held, new])
            every = every[np.append(True, (every[1:] != every[:-1]).any(axis=1))]
            like_next = every[:-1, 0] == every[1:, 0]
            shared = np.append(False, like_next) | np.append(like_next, False)
            shared[0] |= held_shared
            yield _pairs_batch(every[:-1][shared[:-1]])
            held, held_shared = every[-1:], bool(shared[-1])
        yield _pairs_batch(held if held_shared else held[:0])

    return (word_rows.repartition("word").sortWithinPartitions("word", "set_id")
            .mapInArrow(rows, "word long, set_id long"))


def _pairs_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                                      ["word", "set_id"])


def _whole_sets(docs: DataFrame, sets: DataFrame, needed: DataFrame) -> DataFrame:
    """(set_id, codes) of the needed sets, each from one document that has it."""
    chosen = stored(sets.join(needed, "set_id").groupBy("set_id")
                    .agg(F.min("doc_id").alias("doc_id")), "chosen")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, codes, before in _sets(batches):
            yield pa.RecordBatch.from_arrays(
                [signed(_set_ids(codes, before)),
                 pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), signed(codes))],
                ["set_id", "codes"])

    one = (_texts(docs).join(if_small(chosen.select("doc_id")), "doc_id", "left_semi")
           .union(_texts(docs).filter("doc_id is null")))  # some sets have no other documents
    return (one.mapInArrow(rows, "set_id long, codes array<long>")
            .join(if_small(chosen.select("set_id")), "set_id", "left_semi")
            .dropDuplicates(["set_id"]))


@F.pandas_udf(IntegerType())
def _parity_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """Hamming distance of two parity sketches; XORing the halves of the longer one gives its
    shorter form."""
    def distance(x: bytes, y: bytes) -> int:
        x, y = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
        while len(y) > len(x):
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
        return int(np.bitwise_count(x ^ y).sum())
    return pd.Series([distance(x, y) for x, y in zip(a, b, strict=True)], dtype="int32")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) of sets that are alike: bounds on the parity sketches, then whole sets."""
    one = (sets.filter("set_id is not null").select("set_id", "n_shingles", "parity")
           .dropDuplicates(["set_id"]))
    near = stored(
        pairs.join(one.toDF("a", "na", "pa"), "a").join(one.toDF("b", "nb", "pb"), "b")
        .filter(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * threshold)
        .filter(_parity_distance("pa", "pb") * (100 + threshold)
                <= (F.col("na") + F.col("nb")) * (100 - threshold))
        .select("a", "b"), "near")
    needed = near.select(F.col("a").alias("set_id")).union(near.select("b")).distinct()
    whole = stored(_whole_sets(docs, sets, needed), "whole-sets")
    common = F.size(F.array_intersect("ca", "cb"))
    return stored(
        near.join(whole.toDF("a", "ca"), "a").join(whole.toDF("b", "cb"), "b")
        .filter(common * 100 >= (F.size("ca") + F.size("cb") - common) * threshold)
        .select("a", "b"), "links")


def _leaving_common(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Shared words without those that each set can spare, the most frequent first."""
    members = shared.groupBy("word").agg(F.count("set_id").alias("members"))
    spares = (sets.filter("set_id is not null").dropDuplicates(["set_id"])
              .select("set_id", F.explode("spares").alias("s")).select("set_id", "s.tag", "s.spare"))
    tag = F.col("word").bitwiseAND((1 << _TAG_BITS) - 1).cast("int")
    of_set = Window.partitionBy("set_id", "tag").orderBy(F.desc("members"), "word")
    left = (shared.join(members, "word").withColumn("tag", tag).join(spares, ["set_id", "tag"])
            .withColumn("place", F.row_number().over(of_set)).filter("place > spare"))
    return left.select("word", "set_id")


def _folded(parities: list[bytes]) -> np.ndarray:
    """Parity sketches as rows of equal length: the longer ones' halves XORed to the shortest."""
    length = min(map(len, parities))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(p, np.uint8).reshape(-1, length), axis=0)
                     for p in parities]).view(np.uint64)


def _tiles(crowds: DataFrame) -> GroupedData:
    """Each crowd's members dealt into tiles, and the tiles into pairs: ``side`` tells the two apart, and is
    0 throughout where a tile meets itself. No task holds more than two tiles of a crowd."""
    tiles = F.ceil(F.col("members") / TILE_ROWS).cast("int")
    return (crowds.withColumn("tiles", tiles)
            .withColumn("tile", F.pmod(F.xxhash64("set_id"), "tiles").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("first", F.least("tile", "other"))
            .withColumn("second", F.greatest("tile", "other"))
            .withColumn("side", (F.col("tile") > F.col("other")).cast("int"))
            .drop("members", "tiles", "tile", "other").groupBy("crowd", "first", "second"))


class _Tile:
    """Members of two tiles, and which of them may be alike by their parity sketches."""

    def __init__(self, table: pa.Table, threshold: int) -> None:
        self.ids, self.component, self.size, side = (
            table.column(c).to_numpy().copy() for c in ("set_id", "component", "n_shingles", "side"))
        self.bits, self.threshold = _folded(table.column("parity").to_pylist()), threshold
        self.ours = np.flatnonzero(side == 0).tolist()
        self.others = np.flatnonzero(side == (1 if side.any() else 0))

    def close(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of the others close to member ``i`` in another component, and their shares of
        differing bits."""
        differing = np.bitwise_count(self.bits[self.others] ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        both = self.size[self.others] + self.size[i]
        near = ((differing * (100 + self.threshold) <= both * (100 - self.threshold))
                & (self.component[self.others] != self.component[i]))
        return self.others[near], differing[near] / both[near]


def _pairs_table(pairs: list[tuple[int, int]]) -> pa.Table:
    unique = np.unique(np.sort(np.array(pairs, np.int64).reshape(-1, 2), axis=1), axis=0)
    return pa.table({"a": unique[:, 0], "b": unique[:, 1]})


def _closest_in_crowds(crowds: DataFrame, threshold: int) -> DataFrame:
    """Pairs (a, b) of each member with the closest one of every tile, in another component."""
    def compare(table: pa.Table) -> pa.Table:
        tile = _Tile(table.combine_chunks(), threshold)
        least, closest, pairs = np.full(len(tile.ids), np.inf), np.zeros(len(tile.ids), np.int64), []
        for i in tile.ours:
            near, share = tile.close(i)
            if len(near):
                pairs.append((tile.ids[i], tile.ids[near[share.argmin()]]))
                better = share < least[near]
                least[near[better]], closest[near[better]] = share[better], tile.ids[i]
        found = np.isfinite(least)
        return _pairs_table([*pairs, *zip(closest[found], tile.ids[found], strict=True)])

    return _tiles(crowds).applyInArrow(compare, "a long, b long")


def _links_in_crowds(crowds: DataFrame, threshold: int) -> DataFrame:
    """Links (a, b) that join the components of each pair of tiles, one fewer than members at most: whole
    sets are compared here, and members already joined are not compared again."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tile, codes, links = _Tile(table, threshold), table.column("codes").combine_chunks(), []
        for i in tile.ours:
            for j in tile.close(i)[0].tolist():
                if tile.component[i] == tile.component[j]:
                    continue  # joined a moment ago
                common = len(np.intersect1d(codes[i].values.to_numpy(), codes[j].values.to_numpy(), True))
                if common * 100 >= (tile.size[i] + tile.size[j] - common) * threshold:
                    links.append((tile.ids[i], tile.ids[j]))
                    tile.component[tile.component == tile.component[j]] = tile.component[i]
        return _pairs_table(links)

    return _tiles(crowds).applyInArrow(compare, "a long, b long")


def _apart(shared: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Crowds that are not all in one component yet: (crowd, set_id, component, members, n_shingles, parity).

    Sets that agree on one word mostly agree on many, so words are taken together by their smallest
    member, with which all others have been compared: a crowd is all sets that share a word with it."""
    of_word, of_crowd = Window.partitionBy("word"), Window.partitionBy("crowd")
    groups = stored(components(links).toDF("set_id", "component"), "groups")
    one = (sets.filter("set_id is not null").select("set_id", "n_shingles", "parity")
           .dropDuplicates(["set_id"]))
    crowds = (shared.withColumn("crowd", F.min("set_id").over(of_word)).filter("set_id != crowd")
              .select("crowd", "set_id").distinct().join(groups, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id"))
              .withColumn("low", F.min("component").over(of_crowd))
              .withColumn("high", F.max("component").over(of_crowd))
              .withColumn("members", F.count("set_id").over(of_crowd))
              .filter("low != high").drop("low", "high"))
    return stored(crowds.join(one, "set_id"), "apart")


def linked_sets(docs: DataFrame, sets: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """(set_id, component) of every set alike with another one, directly or through others."""
    shared = stored(_shared_words(_word_rows(docs, threshold)), "shared-words")
    shared = stored(_leaving_common(shared, sets), "shared-words")
    first = shared.groupBy("word").agg(F.min("set_id").alias("a"))
    stars = (shared.join(first, "word").filter("set_id != a")
             .select("a", F.col("set_id").alias("b")).distinct())
    links = _links(docs, sets, stars, threshold)

    # The closest ones first: they join most of a crowd with as many pairs as it has members.
    pairs = _closest_in_crowds(_apart(shared, sets, links), threshold).distinct()
    links = links.union(_links(docs, sets, pairs, threshold))

    # Then whole sets of all that are still apart.
    crowds = _apart(shared, sets, links)
    whole = stored(_whole_sets(docs, sets, crowds.select("set_id").distinct()), "whole-sets")
    links = links.union(stored(_links_in_crowds(crowds.join(whole, "set_id"), threshold), "links"))
    return components(links).toDF("set_id", "component")


def near_duplicate_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): (doc_id, n_shingles, component_id).

    Two documents are linked when their sets of distinct five-word shingles (fewer words: the whole
    sequence as one) have a Jaccard similarity of at least ``threshold`` percent; component_id is
    the smallest doc_id reachable by links. Documents without words link with nothing and are their
    own component. Words are what blank, tab or line ends separate; A-Z count as a-z. Rows that
    repeat a doc_id are judged each by its own text; a null doc_id keeps its row, with the
    component of its set. Further columns are ignored."""
    sets = stored(document_sets(docs, threshold), "document-sets")
    groups = linked_sets(docs, sets, threshold)
    # A group of equal sets may hold most rows: its smallest doc_id is a partial aggregate, and
    # the join back is split at run time.
    least = (sets.filter("set_id is not null").groupBy("set_id")
             .agg(F.min("doc_id").alias("least")).join(groups, "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    least = stored(least, "least")
    smallest = least.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = least.join(smallest, "component").select("set_id", "component_id")
    return (sets.join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))
