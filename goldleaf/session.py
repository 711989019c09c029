"""Session settings the warehouse jobs are tuned for.

The jobs do not depend on these settings for correct results (they use
``try_*`` functions under ANSI mode, explicit NULL ordering and explicit
broadcast decisions); the settings only help performance: adaptive query
execution re-plans joins from real sizes, coalesces small shuffle
partitions and splits skewed join partitions.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "goldleaf", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings in ``RECOMMENDED`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, ``spark.checkpoint.dir``.

    Only a local session (tests, a laptop) may run without one: then a
    fresh folder is made and set. On a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        try:
            current = spark.sparkContext.getCheckpointDir()
        except Exception:
            current = None
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        current = tempfile.mkdtemp(prefix="goldleaf-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one job run's files."""
    import uuid

    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again.

    Used where a result feeds several steps. Unlike a cache, the files survive
    a lost executor, and no later query can mistake them for current input.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
