"""Spark session helpers and the shared working folder.

Jobs write their intermediate and published tables under the folder the
cluster names in ``spark.checkpoint.dir``, which must be storage that every
executor can reach. Only a local session may fall back to a fresh folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "basketry") -> SparkSession:
    """A local session configured like the cluster jobs expect."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set with
    ``setCheckpointDir``). A local session without one gets a fresh folder;
    a cluster session without one is a configuration error, because a
    machine-local folder is not visible to the executors.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="basketry-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/basketry/{label}-{uuid.uuid4().hex[:12]}"


def durable(df):
    """Store ``df`` in a fresh folder under the shared checkpoint folder and return the stored copy.

    The files are compressed and read by column, which Spark's own checkpoints are not.
    """
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, "stored")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def checkpointed(df):
    """Checkpoint ``df``, which keeps the partitions and order of its rows, as fitting a model repeatably needs."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
