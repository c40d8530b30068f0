"""How quality filters overlap, and what each one costs in every order of applying them.

Which documents are left depends only on the set of filters applied so far, not on their order. The
sets form a lattice: an edge leads from a set to the same set with one more filter. Counting forwards
how many orders reach a set, and backwards how many lead on from it, gives the number of orders that
pass an edge. One table of removals per edge therefore answers both questions: the steps of an order
are the edges on its path, and a filter's Shapley total is the sum of its edges' removals, each
weighted by the orders that pass it.

Documents are first counted per part and combination of failed filters, so everything after that works
on at most 2**filters rows per part."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import stored

FEW_WORDS = 200
WORD = r"[^\x20\x09-\x0D]+"
#: What makes a document fail, in the order of the bits in ``fails``: under 200 words; under half of the
#: words distinct; over 2% capitals; a symbol of code or tables; a copy of a document with a smaller id.
TEXT_FILTERS = "ABCDE"
_COPY = 1 << TEXT_FILTERS.index("E")


def _text_failures(text: Column) -> Column:
    """Bits of the filters A to D that a text fails."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    distinct, n = F.size(F.array_distinct(words)), F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]", ""))
    rules = [n < FEW_WORDS, 100 * distinct < 50 * n, 100 * capitals > 2 * F.length(text),
             text.rlike("[#$%&*|]")]
    bits = [F.when(rule, 1 << place).otherwise(0) for place, rule in enumerate(rules)]
    return sum(bits[1:], bits[0])


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, fails, documents, good, toxic): documents (doc_id, text, source) by source and by the set of
    failed filters, bit by bit in the order of ``TEXT_FILTERS``; good and toxic count those that ``labels``
    (doc_id, quality, toxic) marks with 1.

    Null texts count as empty, null sources as the empty string. Of equal texts all but those with the
    smallest doc_id fail as copies; a null doc_id is neither a copy nor makes others one, and has no
    label. Repeated labels count once, as 1 if any row says so."""
    text = F.coalesce(F.col("text"), F.lit(""))
    each = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              F.coalesce("source", F.lit("")).alias("part"),
                              F.unhex(F.sha2(text, 256)).alias("content"),
                              _text_failures(text).alias("fails")), "failures")
    rows = each.groupBy("doc_id", "content", "part", "fails").agg(F.count(F.lit(1)).alias("n"))
    marks = (labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"),
                  F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")))
    no = F.lit(False)
    rows = (rows.filter("doc_id is not null").join(marks, "doc_id", "left")
            .unionByName(rows.filter("doc_id is null"), allowMissingColumns=True)
            .withColumns({m: F.coalesce(m, no) for m in ("good", "toxic")}))
    # A text may be that of a third of all documents: copies are added up before their texts meet.
    alike = rows.groupBy("content", "part", "fails", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("least"), F.min_by("n", "doc_id").alias("n_least"),
        F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("n_without_id"))
    first = alike.groupBy("content").agg(F.min("least").alias("first"))
    originals = F.col("n_without_id") + F.when(F.col("least") == F.col("first"),
                                               F.col("n_least")).otherwise(0)
    both = F.array(F.struct(F.col("fails").alias("fails"), originals.alias("documents")),
                   F.struct(F.col("fails").bitwiseOR(_COPY).alias("fails"),
                            (F.col("n") - originals).alias("documents")))
    return (alike.join(first, "content").select("part", "good", "toxic", F.inline(both))
            .groupBy("part", "fails")
            .agg(F.sum("documents").alias("documents"),
                 F.sum(F.when(F.col("good"), F.col("documents")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("documents")).otherwise(0)).alias("toxic")))


def lattice_edges(n_filters: int) -> list[tuple[int, int, int]]:
    """(filters applied before as bits, place of the next filter, orders that take this step)."""
    every = (1 << n_filters) - 1
    reaching, leaving = {0: 1}, {every: 1}
    for state in range(1, every + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(n_filters) if state >> i & 1)
    for state in reversed(range(every)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(n_filters) if not state >> i & 1)
    return [(state, i, reaching[state] * leaving[state | 1 << i])
            for state in range(every) for i in range(n_filters) if not state >> i & 1]


def filter_interactions(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Every step of every order of the filters, for each part.

    ``failures`` has part, fails (bit i: the filter ``filters[i]`` is failed) and the counts documents,
    good and toxic; several rows may share part and fails. One row per part, filter_order (the filters'
    names joined) and step (from 1), with the numbers of documents

    * kept after the step and removed by it, good_lost and toxic_lost among the removed,
    * redundant: failing the step's filter, but removed before,
    * unique_fails: failing this filter only,
    * shapley: removed by this filter, added up over all orders.

    The result has n * n! rows per part, so more than seven filters are refused."""
    if not 0 < len(filters) <= 7:
        raise ValueError("between one and seven filters")
    spark = failures.sparkSession
    edges = F.array([F.struct(F.lit(state).alias("before"), F.lit(place).alias("place"),
                              F.lit(orders).cast("long").alias("orders"))
                     for state, place, orders in lattice_edges(len(filters))])
    fails, before = F.col("fails"), F.col("edge.before")
    filter_bit = F.call_function("shiftleft", F.lit(1), F.col("edge.place"))
    failing = fails.bitwiseAND(filter_bit) != 0
    present = fails.bitwiseAND(before) == 0

    def counted(of: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    steps = (failures.select("part", "fails", "documents", "good", "toxic", F.explode(edges).alias("edge"))
             .groupBy("part", "edge.before", "edge.place", "edge.orders")
             .agg(counted("documents", present & ~failing).alias("kept"),
                  counted("documents", present & failing).alias("removed"),
                  counted("documents", ~present & failing).alias("redundant"),
                  counted("documents", fails == filter_bit).alias("unique_fails"),
                  counted("good", present & failing).alias("good_lost"),
                  counted("toxic", present & failing).alias("toxic_lost"))
             .withColumn("shapley", F.sum(F.col("removed") * F.col("orders"))
                         .over(Window.partitionBy("part", "place"))))
    paths = spark.createDataFrame(
        [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), place)
         for order in permutations(range(len(filters))) for step, place in enumerate(order)],
        "filter_order string, step int, before int, place int")
    return (steps.join(F.broadcast(paths), ["before", "place"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    "good_lost", "toxic_lost", "shapley"))
