"""Read source tables as streams and commit each micro-batch exactly once."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.feeds import content_checksum
from tallyhouse.session import STATE_SETTINGS
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import SourceTables, select_declared_columns

# Maximum bytes that a micro-batch reads per shuffle partition, regardless of backlog size.
BATCH_BYTES_PER_PARTITION = 16 << 20


def read_stream(
    tables: SourceTables, name: str, database: Database, batches: int
) -> DataFrame:
    """Stream a source table in `batches` micro-batches, or more if they would be too large.

    A directory of files is read in place, and later runs pick up newly added files. Any other
    table is first split into files in a staging directory next to the database's tables.
    """
    spark = tables.spark
    df = tables[name]
    source = tables.locate(name)
    if not any(f"/{name}.parquet/" in file for file in df.inputFiles()):
        source = f"{database.folder}/inbox/{name}"
        _stage_incremental_files(tables, name, source, database, batches)
    max_bytes = BATCH_BYTES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    bytes_per_batch = min(Folder(spark, source).size() // batches + 1, max_bytes)
    reader = spark.readStream.schema(df.schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(source)


def _stage_incremental_files(
    tables: SourceTables, name: str, staging_dir: str, database: Database, pieces: int
) -> None:
    """Append a table's new data since the last run to `staging_dir`, split into several files.

    For a database this is its new parts, which are immutable. A file is restaged in full when its
    checksum changes. That, or an interrupted run, can produce duplicates; all streams ignore them.
    """
    source = tables.locate(name)
    note_key = f"delivered {name}"
    previous_state = database.notes.get(note_key)
    if isinstance(source, Database):
        df = select_declared_columns(
            source.read_added(name, previous_state or ()), name
        )
        row_count = df.count()
        current_state = source.tables[name].parts
    else:
        df = tables[name]
        row_count, checksum = content_checksum(df)
        current_state = [f"{row_count} rows summing to {checksum}"]
    if current_state != previous_state:
        with database.change() as txn:
            txn.notes[note_key] = current_state
            writer = df.write.mode("append").option(
                "maxRecordsPerFile", math.ceil(row_count / pieces)
            )
            writer.parquet(staging_dir)


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Deduplicate a stream by `key`, emitting each row on first arrival. State holds only `key`.

    `dropDuplicates` shuffles all duplicates of a row to the same task, so each Arrow batch is
    deduplicated locally first. The remaining rows are sorted, because shuffle data compresses
    better when similar rows are adjacent. Put the lowest-cardinality columns of `stream` first.
    """
    sort_keys = [(name, "ascending") for name in stream.columns]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch)
            indexed = table.append_column("_row", pa.array(np.arange(len(table))))
            first_indices = indexed.group_by(list(key), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield from table.take(first_indices["_row_min"]).sort_by(
                sort_keys
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        list(key)
    )


def rebind_to_session(batch: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to `spark`, so that its joins are planned with that session's config.

    A stream may disable adaptive query execution in its own session, which also disables skew join
    handling. A union inherits the session of its first input.
    """
    return spark.createDataFrame([], batch.schema).limit(0).union(batch)


def publish_batches(
    stream: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[Change, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls `write_batch` in one `database` transaction per micro-batch.

    The batch id is committed with the tables, so a batch that Spark replays after a restart is not
    applied twice. Streaming state is kept on disk, unless the session already has its own state
    store configuration.
    """
    for setting, value in STATE_SETTINGS.items():
        if stream.sparkSession.conf.get(setting, None) is None:
            stream.sparkSession.conf.set(setting, value)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if database.has_run(name, batch_id):
            # An already committed batch must still execute to rebuild the stream's state.
            batch.write.format("noop").mode("append").save()
            return
        with database.change(name, batch_id) as txn:
            write_batch(txn, batch)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{database.folder}/checkpoints/{name}")
        .foreachBatch(commit_batch)
    )


def process_available(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all currently available data."""
    writer.trigger(availableNow=True).start().awaitTermination()
