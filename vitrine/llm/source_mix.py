"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by hash and laid end to end, and that stream is cut into blocks
of equally many words. The mix is a sequence of slots: the golden-ratio point of a slot's number
falls into one source's part of the cumulative targets, so every stretch of the sequence is close to
the targets, not only its whole. A source's slots are ranked, and each takes the block of its rank,
starting again at the end of the stream. DataFrame functions only.

Running sums over a source, which may hold most rows, are taken in chunks and then over the chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import if_small, stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
BLOCK_WORDS = 2048
CHUNK_ROWS = 20_000
_CELLS = 1024
_GOLDEN = 2654435769  # 2**32 divided by the golden ratio


def _before(df: DataFrame, chunk: Column, order: list[str], value: Column, name: str) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of its source_no: by chunk, then by
    ``order``."""
    df = df.withColumn("_chunk", chunk).withColumn("_value", value)
    chunks = Window.partitionBy("source_no").orderBy("_chunk")
    rows = Window.partitionBy("source_no", "_chunk").orderBy(*order)
    chunks, inside = (w.rowsBetween(Window.unboundedPreceding, -1) for w in (chunks, rows))
    sums = df.groupBy("source_no", "_chunk").agg(F.sum("_value").alias("_sum")).withColumn(
        "_offset", F.coalesce(F.sum("_sum").over(chunks), F.lit(0))).drop("_sum")
    return (df.withColumn(name, F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(if_small(stored(sums, "chunk-sums")), ["source_no", "_chunk"])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_chunk", "_value", "_offset"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """From (source, size) per document: source, source_no, documents, source_size, target, take.

    Sources in code-point order, null last, get the weights in turn. Targets share the sum of all
    sizes by weight; none exceeds ``MOST_REPEATS`` times its source, and the excess goes to the others
    by weight. take is the target in whole words. One row per source."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"),
                                           F.count("*").alias("documents"))
               .withColumn("source_no", F.row_number().over(order) - 1)
               .withColumn("weight", weight)
               .withColumn("most", F.col("source_size") * MOST_REPEATS))
    # With the sources in the order in which they fill up, the level (words for each unit of
    # weight) is what the full ones leave to the others, at its highest.
    filling = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0))
    others = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - full) / others)
    return (levels.withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.col("level") * F.col("weight")))
            .withColumn("take", F.least(F.round("target").cast("long"), "most"))
            .select("source", "source_no", "documents", "source_size", "target", "take"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(slot, source_no, block, upto): which block each slot takes, and how many of its words; only a
    source's last slot stops short."""
    whole = F.floor(F.col("take") / F.col("source_size"))
    last = F.col("take") - whole * F.col("source_size")
    runs = Window.orderBy("source_no")
    plan = stored(
        targets.filter("take > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", whole * F.col("blocks") + F.ceil(last / block_words))
        .withColumn("last_words", last)
        .withColumn("high", F.sum("slots").over(runs)).withColumn("low", F.col("high") - F.col("slots"))
        .select("source_no", "blocks", "slots", "last_words", "low", "high"), "slot-plan")
    n = plan.agg(F.max("high")).first()[0] or 0

    at = (F.col("slot") % 2**31 * _GOLDEN % 2**32) / 2**32 * n

    def cell(place: str) -> Column:
        return F.floor(F.col(place) * _CELLS / max(n, 1))

    parts = plan.select("source_no", "low", "high",
                        F.explode(F.sequence(cell("low"), cell("high"))).alias("cell"))
    points = (targets.sparkSession.range(n).withColumnRenamed("id", "slot").withColumn("at", at)
              .withColumn("cell", cell("at")))
    dealt = (points.join(if_small(stored(parts, "slot-parts")), "cell").filter("at >= low and at < high")
             .select("slot", "source_no"))
    ranked = _before(stored(dealt, "slots"), F.floor(F.col("slot") / CHUNK_ROWS), ["slot"], F.lit(1),
                     "rank")
    # The points miss a source's number of slots by a few; those come at the end, or are left out.
    had = dealt.groupBy("source_no").agg(F.count("*").alias("had"))
    closing = (plan.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0)))
               .filter("had < slots")
               .select("source_no", F.explode(F.sequence("had", F.col("slots") - 1)).alias("rank"))
               .select((F.col("rank") + n).alias("slot"), "source_no", "rank"))
    short = (F.col("rank") == F.col("slots") - 1) & (F.col("last_words") % block_words > 0)
    return (ranked.select("slot", "source_no", "rank").union(closing)
            .join(if_small(plan), "source_no").filter("rank < slots")
            .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"),
                    F.when(short, F.col("last_words") % block_words).otherwise(block_words)
                    .alias("upto")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS,
          block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, text_code, size, source_size,
    target and taken, the number of the document's words that the mix takes, repeats counted.

    A size is the number of runs of other characters than blanks and line ends; null texts have
    none. A source takes its target to the word, and no document more than ``MOST_REPEATS`` times.
    The same rows give the same mix in any order; equal rows may differ in what is taken."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size"),
                               F.xxhash64("text").alias("text_code")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    found = sizes.join(if_small(targets.withColumnRenamed("source", "_source")),
                       F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    shuffled = F.xxhash64("doc_id", "text_code", F.lit(7))
    chunk = F.pmod(shuffled, F.ceil(F.col("documents") / CHUNK_ROWS))
    placed = _before(found.withColumn("_order", shuffled), chunk, ["_order", "doc_id", "size"],
                     F.col("size"), "begin")

    slots = schedule(targets, block_words)
    full = F.col("upto") == block_words
    used = slots.groupBy("source_no", "block").agg(
        F.sum(full.cast("long")).alias("times"),
        F.coalesce(F.max(F.when(~full, F.col("upto"))), F.lit(0)).alias("cut"))
    length = F.least(F.lit(block_words), F.col("source_size") - F.col("block") * block_words)
    used = used.join(if_small(targets.select("source_no", "source_size")), "source_no")
    used = if_small(stored(
        _before(used, F.floor(F.col("block") / CHUNK_ROWS), ["block"],
                F.col("times") * length + F.col("cut"), "earlier")
        .select("source_no", "block", "times", "cut", "earlier"), "used-blocks"))

    def taken_up_to(df: DataFrame, place: Column, name: str) -> DataFrame:
        """With the words taken of the source's stream up to and with ``place``. Slots use the
        blocks in turn, so all that is taken lies before a block without slots."""
        inside = place % block_words + 1
        taken = F.col("earlier") + F.col("times") * inside + F.least(inside, F.col("cut"))
        return (df.withColumn("block", F.floor(place / block_words))
                .join(used, ["source_no", "block"], "left")
                .withColumn(name, F.when(place < 0, 0).otherwise(F.coalesce(taken, "take")))
                .drop("block", "times", "cut", "earlier"))

    placed = taken_up_to(placed, F.col("begin") - 1, "_before")
    placed = taken_up_to(placed, F.col("begin") + F.col("size") - 1, "_after")
    return placed.select("doc_id", "text_code", "size", "source_size", "target",
                         F.when(F.col("size") > 0, F.col("_after") - F.col("_before")).otherwise(0)
                         .cast("long").alias("taken"))
