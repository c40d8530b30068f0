"""Spark session defaults and shared-folder settings.

Everything here is plain session configuration: adaptive execution (runtime coalescing of shuffle
partitions and skew-join splitting), a UTC session clock so that UTC load times compare the same on
every cluster, and no web UI.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; explicit ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and job scratch tables.

    The cluster names it in ``spark.checkpoint.dir``; it is read from the session. Only when the
    setting is absent (local tests) is ``fallback`` installed as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured).rstrip("/")
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")
