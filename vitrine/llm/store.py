"""Intermediate tables in the cluster's shared folder, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FOLDERS: dict[int, tuple[DataFrame, str]] = {}  # of the tables written in this process
BROADCAST_ROWS = 500_000  # narrow rows (ids, hashes): some 20 MB on each executor


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session without that
    setting gets a temporary folder of its own; a cluster must name a shared one."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith(("local[", "local")) or \
                spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="vitrine-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return str(folder).rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back: later steps neither repeat
    the work nor depend on the executors that did it."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[id(table)] = (table, path)
    return table


def remove_stored(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` wrote in this process and that nothing will read again."""
    for table in tables:
        _, path = _FOLDERS.pop(id(table))
        spark = table.sparkSession
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when a stored table of narrow rows has at most ``max_rows`` rows;
    otherwise leave the join to a shuffle. The result is the same either way."""
    return F.broadcast(df) if df.count() <= max_rows else df
