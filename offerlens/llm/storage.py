"""Intermediate tables of long jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, every query's shuffle files go as soon as it ends.

    Otherwise Spark deletes them when the driver's garbage collector finds them unused. A driver with little
    to do may not collect for half an hour, while the shuffles of finished steps fill the disks.
    """
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def _write(df: DataFrame, folder: str) -> None:
    with freeing_shuffles(df.sparkSession):
        df.write.parquet(folder)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared folder and read it back, freeing what it took to make it."""
    folder = run_folder(df.sparkSession, name)
    _write(df, folder)
    return df.sparkSession.read.parquet(folder)


@contextmanager
def passing(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A written table that is needed only within a ``with`` block, after which its files go."""
    spark = df.sparkSession
    folder = run_folder(spark, name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    try:
        _write(df, folder)
        yield spark.read.parquet(folder)
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
