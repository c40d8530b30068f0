"""Merkle fixity audit of archive replicas.

Every record of an archive file is hashed once, where it is read. Records are then grouped into
ordered offset ranges, ranges into larger ranges and these into one root for each file; each node
hashes its children's hashes in order. Two replicas are compared by their roots, and only below
nodes that differ are the next smaller ranges compared, down to single records. The work after
hashing is in proportion to the damage, not to the archive. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.store import stored

RANGE_BYTES = 1 << 16  # of the lowest ranges
FAN_OUT = 16


def warc_records(pages: DataFrame, file_pages: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, html) as WARC records: (file, offset, record). A file holds the pages
    of ``file_pages`` consecutive ids in order; rows without an id are left out, null values are
    written as empty ones, and rows that repeat an id follow each other."""
    html, url = (F.coalesce(c, F.lit("")) for c in ("html", "url"))
    record = F.encode(F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"),
        F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html), F.lit("\r\n\r\n"), html, F.lit("\r\n\r\n")), "UTF-8")
    number = F.floor(F.col("page_id") / file_pages)
    before = (Window.partitionBy("file").orderBy("page_id", F.xxhash64("record"))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.filter("page_id is not null")
            .select(F.format_string("pages-%08d.warc", number).alias("file"), "page_id",
                    record.alias("record"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))
            .select("file", "offset", "record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """(file, offset, length, hash) of (file, offset, record); a null record counts as empty."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("file", F.col("offset").cast("long"),
                          F.octet_length(record).cast("long").alias("length"),
                          F.sha2(record, 256).alias("hash"))


def _level(children: DataFrame, span: int) -> DataFrame:
    """Nodes (file, node, hash) over ranges of ``span``, from (file, node, hash) below them. A node
    has at most ``FAN_OUT`` children, or the records that begin within ``RANGE_BYTES``."""
    ordered = F.array_sort(F.collect_list(F.struct("node", "hash")))
    return (children.groupBy("file", F.floor(F.col("node") / span).alias("parent"))
            .agg(ordered.alias("below"))
            .select("file", F.col("parent").alias("node"),
                    F.sha2(F.to_json("below").cast("binary"), 256).alias("hash")))


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """The levels of each file's tree above its records, the lowest ranges first."""
    leaves = hashes.select("file", F.col("offset").alias("node"),
                           F.concat_ws(":", "length", "hash").alias("hash"))
    tree = [stored(_level(leaves, RANGE_BYTES), "tree")]
    while len(tree) < levels:
        tree.append(stored(_level(tree[-1], FAN_OUT), "tree"))
    return tree


def _differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """(file, node) that only one side has or whose hashes differ."""
    return (one.join(other.withColumnRenamed("hash", "hash2"), ["file", "node"], "full")
            .filter(~F.col("hash").eqNullSafe(F.col("hash2"))).select("file", "node"))


def fixity_audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record in which two replicas differ: (file, offset, length, replica_length, state).

    Both have (file, offset, record). state is ``changed``, ``missing`` (only in the original) or
    ``extra`` (only in the replica); the missing side's length is null. A file that only one side has
    is reported record by record. Rows without a file or offset are left out; records that repeat a
    file and offset are compared as a group and reported once for each combination."""
    known = "file is not null and offset is not null"
    sides = [stored(record_hashes(x.filter(known)), "record-hashes") for x in (original, replica)]
    end = max(s.agg(F.max("offset")).first()[0] or 0 for s in sides)
    levels, span = 1, RANGE_BYTES
    while span <= end:
        levels, span = levels + 1, span * FAN_OUT
    trees = [hash_tree(s, levels) for s in sides]
    suspect = stored(_differing(trees[0][-1], trees[1][-1]), "suspect")
    for level in range(levels - 2, -1, -1):
        below = [tree[level].withColumn("parent", F.floor(F.col("node") / FAN_OUT)).join(
            suspect.toDF("file", "parent"), ["file", "parent"], "left_semi").drop("parent")
            for tree in trees]
        suspect = stored(_differing(*below), "suspect")
    a, b = (s.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES))
            .join(suspect, ["file", "node"], "left_semi").drop("node") for s in sides)
    state = (F.when(F.col("replica_hash").isNull(), "missing").when(F.col("hash").isNull(), "extra")
             .otherwise("changed"))
    return (a.join(b.toDF("file", "offset", "replica_length", "replica_hash"), ["file", "offset"],
                   "full")
            .filter(~F.col("hash").eqNullSafe(F.col("replica_hash")))
            .select("file", "offset", "length", "replica_length", state.alias("state")))
