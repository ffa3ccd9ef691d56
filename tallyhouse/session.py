"""Spark session builders and the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Use RocksDB because the streaming state holds every id seen so far and outgrows the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Joins on hot product, room or client keys rely on AQE splitting skewed partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **STATE_SETTINGS,
}


def build_session(
    name: str = "tallyhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with `SETTINGS`; the master and resource sizing are left to the launcher."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def build_hash_join_session(spark: SparkSession) -> SparkSession:
    """Clone `spark`, preferring shuffled hash joins when all build-side partitions are small.

    This avoids sorting the probe side, so a task does not have to buffer the rows of a hot key.
    """
    settings = spark.conf.getAll
    advisory_partition_size = spark.conf.get(
        "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    settings.setdefault(
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
        advisory_partition_size,
    )
    session = spark.newSession()
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session
