"""Resolve source tables by name and read them with their declared schemas."""

from collections.abc import Iterator, Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.database import Database
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.schemas import FEEDS, SCHEMAS, to_ddl

SourceDir = str | Sequence[str]


class SourceTables(Mapping[str, DataFrame]):
    """The source tables in one or more directories, which are searched in order.

    A directory is either an extract, with a `<table>.parquet` file or directory per table, or a
    database written by an upstream job. This lets one job's output be the next job's input.

    Loads add lineage columns that record where each row came from. A job that writes a table back
    sets `all_columns` to preserve them.
    """

    def __init__(
        self, spark: SparkSession, source_dir: SourceDir, all_columns: bool = False
    ):
        folders = [source_dir] if isinstance(source_dir, str | PathLike) else source_dir
        self.spark = spark
        self.folders = [str(folder) for folder in folders]
        self._all_columns = all_columns
        self._databases: dict[str, Database] = {}

    def __getitem__(self, name: str) -> DataFrame:
        source = self.locate(name)
        if not isinstance(source, Database):
            return self.spark.read.schema(to_ddl(SCHEMAS[name])).parquet(source)
        df = source.read(name, internal=self._all_columns)
        return (
            df
            if self._all_columns or name not in SCHEMAS
            else select_declared_columns(df, name)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def once(self, name: str) -> DataFrame:
        """Read a table, deduplicating it if it is a feed. Only feeds contain redelivered rows."""
        return self[name].distinct() if name in FEEDS else self[name]

    def with_all_columns(self) -> "SourceTables":
        """Return a view of the same table versions with `all_columns` enabled."""
        tables = SourceTables(self.spark, self.folders, all_columns=True)
        tables._databases = self._databases
        return tables

    def behind(self, database: Database) -> "SourceTables":
        """Return a view for loads that reads `database` first and falls back to the sources."""
        return SourceTables(
            self.spark, [database.folder, *self.folders], all_columns=True
        )

    def locate(self, name: str) -> str | Database:
        """Return the path of a table's extract, or the database that contains the table."""
        for folder in self.folders:
            if name in self._database(folder):
                return self._database(folder)
            if Folder(self.spark, folder).holds(f"{name}.parquet"):
                return f"{folder}/{name}.parquet"
        raise FileNotFoundError(f"No table {name} in {', '.join(self.folders)}")

    def note(self, key: str) -> str | list[str] | None:
        """Return the metadata value for `key` from the first database that has it, or None."""
        all_notes = (self._database(folder).notes for folder in self.folders)
        return next((notes[key] for notes in all_notes if key in notes), None)

    def _database(self, folder: str) -> Database:
        """Open and cache a database, so that all its tables are read from the same snapshot."""
        if folder not in self._databases:
            self._databases[folder] = Database(self.spark, folder)
        return self._databases[folder]


def select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the columns in a source table's schema, filling any missing ones with nulls."""
    return df.selectExpr(
        *[
            (
                f"`{column}`"
                if column in df.columns
                else f"CAST(NULL AS {data_type}) AS `{column}`"
            )
            for column, data_type in SCHEMAS[name].items()
        ]
    )
