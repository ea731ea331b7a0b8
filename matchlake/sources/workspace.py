"""Shared folders for tables that a job writes and reads again."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any."""
    return (spark.sparkContext.getCheckpointDir()
            or spark.sparkContext.getConf().get("spark.checkpoint.dir"))


def work_folder(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, under the session's checkpoint folder.

    A session on one machine without a checkpoint folder gets a temporary one.  On a
    cluster a machine-local folder would be invisible to the other machines, so there
    `spark.checkpoint.dir` must name a shared one.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
        root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """`df` written as Parquet and read back: later steps start from the files, so a lost
    executor costs only the tasks that were running."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for one step."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def unsorted_partitions(spark: SparkSession):
    """Write partitioned tables with a file open for each of a few partitions.

    Otherwise each task sorts all its rows by partition first, in memory that grows with them.
    A task that meets more partitions than files may be open sorts the rest.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "4")
