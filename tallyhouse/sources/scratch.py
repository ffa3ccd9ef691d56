"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import Folder, OwnFolder

# This process's scratch directories, keyed by shared root.
_workspaces: dict[str, OwnFolder] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch space."""
    root = get_shared_root(spark)
    if root not in _workspaces:
        _workspaces.setdefault(root, Folder(spark, root).new_subfolder("tallyhouse"))
    return f"{_workspaces[root].location}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch space as Parquet and read it back, so it is computed only once.

    This truncates lineage in a way that survives executor loss. Unlike a checkpoint, the result
    supports column pruning, and Spark plans downstream joins from its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_scratch() -> None:
    """Delete this process's scratch space, invalidating any DataFrames that read from it."""
    while _workspaces:
        _, workspace = _workspaces.popitem()
        workspace.remove()
