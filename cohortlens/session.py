"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame

from pyspark.sql import SparkSession

FEW_ROWS = 10_000


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "cohortlens") -> SparkSession:
    """A session with AQE on, UTC time and the web UI off.

    On a cluster, launch with spark-submit instead and set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a fresh temporary
    folder; a cluster session without it is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    folder = tempfile.mkdtemp(prefix="cohortlens-")
    sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one version of an output table."""
    return f"{shared_dir(spark)}/tables/{name}/v-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, name: str = "step") -> DataFrame:
    """Materialize ``df`` as a Parquet table in the shared folder and read it back.

    Used between the rounds of iterative jobs: the next round starts from a
    plain file scan, so neither lineage nor the logical plan grows with the
    round count, and the data survives the loss of an executor (unlike cached
    or locally checkpointed data).
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)  # a known schema spares a job to find it


def join_large(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
               n: int | None = None) -> DataFrame:
    """Join two tables that both grow with the data.

    A written table of numbers is small on disk, so Spark would broadcast it and pass it whole
    through the driver, many times its size. Here both sides are dealt out by their keys. Only
    where the data is known to have few rows (``n``) is the choice left to Spark.
    """
    return left.join(right if n is not None and n <= FEW_ROWS else right.hint("merge"), on, how)
