"""Staging tables for long jobs, keeping only one step's shuffle files on disk at a time."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession

from tallyhouse.sources.folders import Folder, OwnFolder
from tallyhouse.sources.scratch import new_scratch_folder, get_shared_root

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame) -> DataFrame:
    """Materialise `rows` in shared scratch storage so the result survives executor loss."""
    return _write_and_read(rows, new_scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `stage`, but delete the staging table when the context exits."""
    folder = _create_staging_folder(rows.sparkSession)
    try:
        yield _write_and_read(rows, folder.location)
    finally:
        folder.remove()


def stage_in_waves(
    dfs: Iterable[DataFrame], wave: Column, num_waves: int
) -> Iterator[DataFrame]:
    """Stage `dfs` sequentially, partitioned by `wave`, and yield each non-empty partition.

    `wave` must be in `[0, num_waves)`. Each partition is deleted when the next is requested, so a
    job that processes them in turn never has its full input and output on disk at the same time.
    """
    folder = None
    for rows in dfs:
        spark = rows.sparkSession
        folder = folder or _create_staging_folder(spark)
        writer = rows.withColumn("wave", wave).write.partitionBy("wave").mode("append")
        _write(spark, writer, folder.location)
    if folder is None:
        return
    for wave_id in range(num_waves):
        partition = folder.child(f"wave={wave_id}")
        if Folder(spark, folder.location).holds(partition.name):
            yield spark.read.schema(rows.schema).parquet(partition.location)
            partition.remove()
    folder.remove()


def _create_staging_folder(spark: SparkSession) -> OwnFolder:
    return Folder(spark, get_shared_root(spark)).new_subfolder("stage")


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    _write(rows.sparkSession, rows.write, location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _write(spark: SparkSession, writer: DataFrameWriter, location: str) -> None:
    """Write Parquet and clean up the obsolete shuffle files, which Spark would keep until GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        writer.parquet(location, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
