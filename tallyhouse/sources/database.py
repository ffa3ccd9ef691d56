"""Atomic commits across multiple Parquet tables.

A job writes new files to its own staging folder, then commits by publishing a small manifest that
lists the folders of every table. Committed files are immutable, so an interrupted run has no
visible effect and is safe to retry. Only one writer per database is supported at a time.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.mutations import with_computed_columns
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.merging import VERSION, MergeRule
from tallyhouse.sources.schemas import Columns, to_ddl
from tallyhouse.sources.scratch import new_scratch_folder

# A merge-on-read table is compacted into one part when it would exceed this many parts.
MAX_MERGED_PARTS = 16
# Tiered compaction of appended parts: this many at one level become one at the next level.
PARTS_PER_COMPACTION = 8

_ROUTE = "route"


@dataclass
class StoredTable:
    """Manifest entry for one table. `parts` are folders relative to the database root.

    `folds` maps each compacted part to its compaction level: how often its rows were rewritten.
    """

    columns: dict[str, str] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    last_id: int | None = None
    computed: dict[str, str] = field(default_factory=dict)
    dropped: list[str] = field(default_factory=list)
    merge_rule: dict | None = None
    folds: dict[str, int] = field(default_factory=dict)


class Database:
    """A snapshot of the tables in `folder` when opened, plus this instance's later commits.

    Without a folder, the database starts empty in the application's scratch space. `notes` holds
    small metadata values that are committed with the tables for later jobs to read.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_folder(spark, "database"))
        self.tables: dict[str, StoredTable] = {}
        self.notes: dict[str, str | list[str]] = {}
        self._steps: dict[str, int] = {}
        self._manifests = Folder(spark, f"{self.folder}/manifests")
        manifest_files = [
            name for name in self._manifests.names() if name.endswith(".json")
        ]
        self.version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )
        if self.version:
            manifest = json.loads(
                self._manifests.read_text(_manifest_name(self.version))
            )
            self.tables = {
                name: StoredTable(**entry) for name, entry in manifest["tables"].items()
            }
            self._steps = manifest["steps"]
            self.notes = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(
        self, name: str, as_of: datetime | None = None, internal: bool = False
    ) -> DataFrame:
        """Read a table, evaluating its computed columns at `as_of` (default: the current time).

        Columns prefixed with an underscore hold job metadata and are hidden unless `internal` is set.
        """
        return _read_table(self, self.tables[name], as_of, internal)

    def read_added(self, name: str, known_parts: Sequence[str]) -> DataFrame:
        """Read incrementally, skipping `known_parts`. Merge-on-read tables are always read in full."""
        table = self.tables[name]
        parts_to_read = [
            part for part in table.parts if table.merge_rule or part not in known_parts
        ]
        return _read_table(self, replace(table, parts=parts_to_read))

    def read_or(self, name: str, initial: DataFrame) -> DataFrame:
        """Read a table, or return `initial` if the table does not exist yet."""
        return self.read(name) if name in self else initial

    def has_run(self, step: str, sequence: int = 0) -> bool:
        """Return whether `step` was committed with a sequence number of at least `sequence`."""
        return self._steps.get(step, -1) >= sequence

    @contextmanager
    def change(self, step: str | None = None, sequence: int = 0) -> Iterator["Change"]:
        """Open a transaction that commits atomically when the block exits without an error.

        `step` and `sequence` are committed with the tables so `has_run` can check them on restart.
        """
        version = self.version + 1
        staging = Folder(self.spark, self.folder).new_subfolder(f"data-{version}")
        try:
            with ThreadPoolExecutor() as writer_pool:
                transaction = Change(self, staging.name, writer_pool)
                yield transaction
                transaction.fold_parts()
                transaction.wait()
        except BaseException:
            staging.remove()
            raise
        steps = self._steps if step is None else {**self._steps, step: sequence}
        tables = {name: asdict(table) for name, table in transaction.tables.items()}
        manifest = json.dumps(
            {"tables": tables, "steps": steps, "notes": transaction.notes}, indent=1
        )
        self._manifests.publish_text(_manifest_name(version), manifest)
        self.version, self.tables, self._steps = version, transaction.tables, steps
        self.notes = transaction.notes


class Change:
    """A transaction whose writes commit together. Independent writes run as concurrent Spark jobs."""

    def __init__(
        self, database: Database, staging: str, writer_pool: ThreadPoolExecutor
    ):
        self.database = database
        self.tables = deepcopy(database.tables)
        self.notes = dict(database.notes)
        self._staging = staging
        self._writers = writer_pool
        self._writes: list[Future] = []

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted changes."""
        self.wait()
        return _read_table(self.database, self.tables[name])

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`, preserving its ID counter and computed columns."""
        previous_table = self.tables.get(name, StoredTable())
        self.tables[name] = StoredTable(
            last_id=previous_table.last_id, computed=previous_table.computed
        )
        self.append(name, df.drop(*previous_table.computed))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each of the given tables using `replace`."""
        for name, df in tables.items():
            self.replace(name, df)

    def append(self, name: str, df: DataFrame, **options: object) -> None:
        """Append `df` to a table as a new part, passing `options` to the DataFrameWriter."""
        self._open(name, df).parts.append(
            self._write(name, df.write.options(**options))
        )

    def append_routed(
        self, df: DataFrame, route: Column, columns: Mapping[str, Sequence[str]]
    ) -> dict[str, DataFrame]:
        """Append each row to the table named by `route`, evaluating `df` only once.

        `columns` maps each table to the columns it stores. Returns each table's newly written rows.
        """
        tables = {
            name: self._open(name, df.select(*column_names))
            for name, column_names in columns.items()
        }
        folder = self._write(
            "routed", df.withColumn(_ROUTE, route).write.partitionBy(_ROUTE)
        )
        self.wait()
        root = Folder(self.database.spark, self.database.folder)
        appended_by_table = {}
        for name, table in tables.items():
            part = f"{folder}/{_ROUTE}={name}"
            parts = [part] if root.holds(part) else []
            table.parts += parts
            appended_by_table[name] = _read_parts(self.database, table.columns, parts)
        return appended_by_table

    def merge(self, name: str, df: DataFrame, rule: MergeRule) -> None:
        """Merge `df`, which must have one row per key, into a table by writing only those rows.

        `rule` is applied at read time (merge-on-read). Periodic compaction keeps reads cheap.
        """
        df = df.withColumn(VERSION, F.lit(self.database.version))
        table = self._open(name, df)
        table.merge_rule = asdict(rule)
        if len(table.parts) >= MAX_MERGED_PARTS:
            existing_df = _read_parts(self.database, table.columns, table.parts)
            df, table.parts = (
                rule.combine(existing_df.unionByName(df, allowMissingColumns=True)),
                [],
            )
        table.parts.append(self._write(name, df.write))

    def raise_last_id(self, name: str, last_id: int | None) -> None:
        """Advance the ID high-water mark to at least `last_id`. Deleting rows does not free IDs."""
        table = self.tables[name]
        table.last_id = max(
            (n for n in (table.last_id, last_id) if n is not None), default=None
        )

    def add_computed_column(self, name: str, column: str, expression: str) -> None:
        """Add a column evaluated at read time; the SQL `expression` may use `run_time`."""
        self.tables[name].computed[column] = expression
        self._check_readable(name)

    def drop_column(self, name: str, column: str) -> None:
        """Drop a stored or computed column from the table metadata, without rewriting any files."""
        table = self.tables[name]
        del (table.computed if column in table.computed else table.columns)[column]
        table.dropped.append(column)
        self._check_readable(name)

    def fold_parts(self) -> None:
        """Run tiered compaction to limit the number of parts. Each row is rewritten O(log n) times."""
        for name, table in self.tables.items():
            while not table.merge_rule and len(table.parts) >= PARTS_PER_COMPACTION:
                latest_parts = table.parts[-PARTS_PER_COMPACTION:]
                levels = {table.folds.get(part, 0) for part in latest_parts}
                if len(levels) > 1:
                    break
                self.wait()
                compacted_part = self._write(
                    name, _read_parts(self.database, table.columns, latest_parts).write
                )
                table.parts[-PARTS_PER_COMPACTION:] = [compacted_part]
                table.folds = {
                    part: level
                    for part, level in table.folds.items()
                    if part not in latest_parts
                }
                table.folds[compacted_part] = levels.pop() + 1

    def wait(self) -> None:
        """Block until all writes complete, raising the first failure."""
        for future in self._writes:
            future.result()

    def _check_readable(self, name: str) -> None:
        """Fail fast, rather than on the next read, if a computed column cannot be resolved."""
        self.read(name)

    def _open(self, name: str, df: DataFrame) -> StoredTable:
        """Get or create a table's manifest entry and merge the schema of `df` into it.

        Raises ValueError on a type mismatch. Columns missing from a part are read as null.
        """
        table = self.tables.setdefault(name, StoredTable())
        for column, dtype in df.dtypes:
            if (
                column not in table.dropped
                and table.columns.setdefault(column, dtype) != dtype
            ):
                raise ValueError(
                    f"{name}.{column} is {table.columns[column]}, not {dtype}"
                )
        return table

    def _write(self, name: str, writer: DataFrameWriter) -> str:
        part = f"{self._staging}/{name}-{len(self._writes)}"
        write_parquet = inheritable_thread_target(self.database.spark)(writer.parquet)
        self._writes.append(
            self._writers.submit(write_parquet, f"{self.database.folder}/{part}")
        )
        return part


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _read_table(
    database: Database,
    table: StoredTable,
    as_of: datetime | None = None,
    internal: bool = False,
) -> DataFrame:
    df = _read_parts(database, table.columns, table.parts)
    if table.merge_rule:
        rule = MergeRule(**table.merge_rule)
        df = rule.visible(rule.combine(df) if len(table.parts) > 1 else df)
    if not internal:
        df = df.drop(*[name for name in table.columns if name.startswith("_")])
    return with_computed_columns(df, table.computed, as_of) if table.computed else df


def _read_parts(
    database: Database, columns: Columns, parts: Sequence[str]
) -> DataFrame:
    if not parts:
        null_exprs = [
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
        ]
        return database.spark.range(0).selectExpr(*null_exprs).limit(0)
    paths = [f"{database.folder}/{part}" for part in parts]
    return database.spark.read.schema(to_ddl(columns)).parquet(*paths)
