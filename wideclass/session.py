"""Session-level helpers: where jobs write the tables they read back."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder on shared storage that this session names for checkpoints.

    Jobs cut long lineages by writing tables under this folder, so a lost
    executor only costs the work since the last written table. The folder is
    read from ``spark.checkpoint.dir`` (or an already set checkpoint folder of
    the context). Only a local session without either gets a fresh folder of
    its own; a cluster session must name one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        path = tempfile.mkdtemp(prefix="wideclass-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return os.path.join(shared_root(spark), "wideclass", f"{job}-{uuid.uuid4().hex[:12]}")


# Rows of a few hundred features shrink to a tenth or less in Parquet, so tasks
# of a usual file size would hold over a gigabyte of them once they are read.
WIDE_ROWS_PER_FILE = 8192
# Tree learners keep several kilobytes for each such row of a task.
WIDE_ROWS_PER_TASK = 32768


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back.

    Reading the written table back cuts the lineage: later stages start from
    files on shared storage instead of recomputing the upstream plan. The
    write fails if ``path`` exists, so nothing already there is replaced.
    ``rows_per_file`` bounds the rows of a file, and so those of a task that
    reads the table: Spark gives a task only so many files.
    """
    writer = df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # An empty partitioned table holds no file that tells its columns.
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_rows(df: DataFrame, key: str = "ID") -> DataFrame:
    """``df`` in as many tasks as it needs for some ``WIDE_ROWS_PER_TASK`` rows in each.

    A table that has enough tasks stays as it is. Otherwise the rows are dealt
    out by ``key`` once and kept in the checkpoint folder, so that the many
    passes of a fit do not shuffle them again. ``key`` must have few equal values.
    """
    tasks = -(-df.count() // WIDE_ROWS_PER_TASK)
    if tasks <= df.rdd.getNumPartitions():
        return df
    shared_root(df.sparkSession)
    return df.repartition(tasks, key).checkpoint()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
