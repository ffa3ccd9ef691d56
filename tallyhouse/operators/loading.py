"""Batch inserts into declared tables, with defaults, validation, id generation and quarantine."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.constraints import (
    REJECT_REASON,
    Rule,
    accepted,
    require_empty,
    validate,
)
from tallyhouse.operators.feeds import row_hash
from tallyhouse.operators.joins import lookup, with_match_flag
from tallyhouse.operators.mutations import with_computed_columns
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.database import Change, Database
from tallyhouse.sources.schemas import Columns

# Reject reason for a row whose id already exists in the target table.
IN_TARGET = "in_target"

# Row provenance: the hash of the feed row as delivered, or the `_GENERATED` sentinel if the row's
# id was generated. Null for rows that were imported as is.
_ORIGIN, _GENERATED = "_origin", 0


@dataclass(frozen=True)
class IdentityColumn:
    """An auto-increment column, set to `seed`, `seed + step`, ... when a batch omits it."""

    column: str
    seed: int = 1
    step: int = 1

    def after(self, last_id: int | None) -> int:
        """Return the id that follows `last_id`, or `seed` if no id has been assigned yet."""
        return self.seed if last_id is None else last_id + self.step


@dataclass(frozen=True)
class Table:
    """A target table definition. `defaults` are SQL expressions; `run_time` is the load time."""

    name: str
    columns: Columns
    rules: Sequence[Rule] = ()
    identity: IdentityColumn | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def quarantine(self) -> str:
        """The name of the table that stores rejected rows with their `reject_reason`."""
        return f"{self.name}_quarantine"

    def rules_of(self, *rule_types: type) -> list[Rule]:
        """Return the rules of the given types, in declaration order."""
        return [rule for rule in self.rules if isinstance(rule, rule_types)]

    def traced_by(self, **columns: str) -> "Table":
        """Return a copy of the table definition with lineage columns prepended."""
        return replace(self, columns={**columns, **self.columns})

    def by_position(self, df: DataFrame) -> DataFrame:
        """Rename the columns of `df` by position to match the table, skipping the identity column."""
        identity_column = self.identity.column if self.identity else None
        return df.toDF(*[name for name in self.columns if name != identity_column])

    def conform(self, df: DataFrame, as_of: datetime | None = None) -> DataFrame:
        """Align `df` with the table's schema, casting each column to its declared type.

        Missing columns get their default, or null. Explicit nulls are preserved.
        """
        input_columns = set(df.columns)
        if unknown_columns := input_columns - set(self.columns):
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(unknown_columns))}"
            )
        missing_columns = [name for name in self.columns if name not in input_columns]
        if missing_columns:
            df = with_computed_columns(
                df, {n: self.defaults.get(n, "NULL") for n in missing_columns}, as_of
            )
        return df.selectExpr(
            *[f"CAST(`{n}` AS {t}) AS `{n}`" for n, t in self.columns.items()]
        )

    def single_row(
        self, spark: SparkSession, as_of: datetime | None = None, **values: object
    ) -> DataFrame:
        """Build a one-row DataFrame from literal `values`, with defaults for the other columns."""
        literals = [F.lit(value).alias(name) for name, value in values.items()]
        return self.conform(spark.range(1, numPartitions=1).select(literals), as_of)


def insert(
    change: Change,
    table: Table,
    df: DataFrame,
    *,
    parents: Mapping[str, DataFrame] | None = None,
    number_by: Sequence[str] = (),
    after_id: int | None = None,
    as_of: datetime | None = None,
    strict: bool = False,
    new_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Append the rows that pass the table's rules and quarantine the rest.

    With `number_by`, accepted rows are assigned ids in that order, starting after the greater of
    the table's last id and `after_id`. Otherwise they keep their supplied ids, and the id counter
    advances past them. With `strict`, any rejected row raises `ConstraintViolation` before
    anything is written. See `remap_accepted_keys` for `new_keys`.

    Returns the accepted rows as written, for dependent writes in the same change.
    """
    validated_df = validate(table.conform(df, as_of), table.rules, parents)
    validated_df = remap_accepted_keys(validated_df, new_keys or {})
    if not number_by:
        return write_validated(change, table, validated_df, strict)

    if strict:
        _require_accepted(table, validated_df)
    last_ids = [n for n in (last_used_id(change, table), after_id) if n is not None]
    identity = table.identity
    first_id = identity.after(max(last_ids, default=None))
    numbered = number_rows(
        validated_df, number_by, identity.column, first_id, identity.step, accepted()
    )
    generated_df = numbered.rows.withColumn(_ORIGIN, F.lit(_GENERATED).cast("bigint"))
    inserted_df = _append_or_quarantine(change, table, generated_df)
    change.raise_last_id(table.name, numbered.last)
    return inserted_df


def validate_new_rows(
    database: Database, table: Table, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Deduplicate a feed, drop previously loaded rows and add `reject_reason` to the rest.

    Only an exact duplicate of a delivered row counts as already loaded, even if maintenance has
    since updated the stored row. Any other row with an existing id, especially a generated id,
    is a key conflict.
    """
    key = table.identity.column
    new_df = df.distinct().withColumn(_ORIGIN, row_hash(df.columns))
    loaded_hashes = {}
    for name in (table.name, table.quarantine):
        if name in database:
            stored_df = _read_with_origin(database, name)
            content_hash = row_hash(
                [column for column in df.columns if column in stored_df.columns]
            )
            loaded_hashes[name] = stored_df.select(
                key, F.coalesce(_ORIGIN, content_hash).alias(_ORIGIN)
            )
            loaded_df = loaded_hashes[name].withColumnRenamed(_ORIGIN, "_seen")
            is_duplicate = F.col("_seen").isin(F.col(_ORIGIN), content_hash)
            new_df = lookup(
                new_df,
                loaded_df,
                [key],
                "left_anti",
                where=is_duplicate,
                null_safe=False,
            )
    validated_df = validate(new_df, table.rules, parents)
    return reject_existing_ids(
        database, table, validated_df, loaded_hashes.get(table.name)
    )


def reject_existing_ids(
    database: Database,
    table: Table,
    validated_df: DataFrame,
    loaded_hashes_df: DataFrame | None = None,
) -> DataFrame:
    """Reject otherwise valid rows whose id already exists in the table.

    A caller that has already deduplicated against the table passes the ids and hashes it used as
    `loaded_hashes_df`, so that both joins share one scan and one shuffle of the table.
    """
    if table.name not in database:
        return validated_df
    if loaded_hashes_df is None:
        existing_ids_df = database.read(table.name).select(table.identity.column)
        flagged_df = with_match_flag(validated_df, existing_ids_df, "_stored")
    else:
        flagged_df = with_match_flag(
            validated_df, loaded_hashes_df, "_stored", differing_in=_ORIGIN
        )
    reason = F.coalesce(REJECT_REASON, F.when(F.col("_stored"), IN_TARGET))
    return flagged_df.withColumn(REJECT_REASON, reason).drop("_stored")


def remap_accepted_keys(
    validated_df: DataFrame, new_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Remap key columns of accepted rows using (old, new) id pairs. Rejected rows are unchanged."""
    for column, key_map_df in new_keys.items():
        value = F.when(accepted(), F.col("_new_key")).otherwise(F.col(column))
        mapped_df = lookup(validated_df, key_map_df.toDF(column, "_new_key"), [column])
        validated_df = mapped_df.withColumn(column, value).drop("_new_key")
    return validated_df


def insert_explicit_ids(change: Change, table: Table, df: DataFrame) -> DataFrame:
    """Append rows with their supplied ids, validating only the primary key.

    All rows whose id is null, already stored or duplicated within the batch are quarantined.
    Returns one row per id in the batch, with its row count (`copies`) and `outcome`.
    """
    key = table.identity.column
    df = table.conform(df)
    existing_ids_df = change.database.read_or(table.name, df.limit(0)).select(key)
    counts_df = df.groupBy(key).agg(F.count("*").alias("copies"))
    reason = (
        F.when(F.col(key).isNull(), "missing")
        .when(F.col("_stored"), IN_TARGET)
        .when(F.col("copies") > 1, "repeated")
    )
    validated_ids_df = with_match_flag(
        counts_df, existing_ids_df, "_stored"
    ).withColumn(REJECT_REASON, reason)
    rejected_ids_df = validated_ids_df.filter(~accepted()).select(key, REJECT_REASON)
    write_validated(change, table, lookup(df, rejected_ids_df, [key]))
    change.raise_last_id(table.name, last_used_id(change, table))
    outcome = F.coalesce(REJECT_REASON, F.lit("inserted"))
    return validated_ids_df.select(key, "copies", outcome.alias("outcome"))


def write_validated(
    change: Change, table: Table, validated_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Write rows that already have ids and a `reject_reason` column; return the accepted rows."""
    if strict:
        _require_accepted(table, validated_df)
    inserted_df = _append_or_quarantine(change, table, validated_df)
    if table.identity and change.tables[table.name].last_id is not None:
        change.raise_last_id(table.name, get_max_id(inserted_df, table.identity.column))
    return inserted_df


def bootstrap_table(change: Change, table: Table, df: DataFrame) -> None:
    """Initialize a table from existing data without validation. No-op if the table exists."""
    if table.name not in change.tables:
        change.append(table.name, df)


def last_used_id(change: Change, table: Table) -> int | None:
    """Return the table's id counter, falling back to its maximum stored id."""
    if table.name not in change.tables:
        return None
    if (counter := change.tables[table.name].last_id) is not None:
        return counter
    return get_max_id(change.read(table.name), table.identity.column)


def filter_unloaded_rows(
    database: Database, table: Table, df: DataFrame, *keys: str
) -> DataFrame:
    """Return the rows whose `keys` no earlier load accepted or rejected, so reruns are idempotent."""
    for name in (table.name, table.quarantine):
        if name in database and set(keys) <= set(database.tables[name].columns):
            df = df.join(database.read(name), list(keys), "left_anti")
    return df


def read_load_outcome(
    database: Database, table: Table, generated: bool | None = None
) -> DataFrame:
    """Return the union of a table and its quarantine; accepted rows have a null `reject_reason`.

    Set `generated` to True for only the rows loaded with id generation, or False for the rest.
    """
    stored_df, rejected_df = (
        _read_with_origin(database, n) for n in (table.name, table.quarantine)
    )
    combined_df = stored_df.unionByName(rejected_df, allowMissingColumns=True)
    if generated is not None:
        combined_df = combined_df.filter(_is_generated() == generated)
    return combined_df.select(*table.columns, REJECT_REASON)


def get_max_id(df: DataFrame, column: str) -> int | None:
    """Return the maximum value of an id column, or None for an empty table."""
    return df.agg(F.max(column)).first()[0]


def _is_generated() -> Column:
    return F.col(_ORIGIN).eqNullSafe(_GENERATED)


def _read_with_origin(database: Database, table_name: str) -> DataFrame:
    df = database.read(table_name, internal=True)
    return (
        df
        if _ORIGIN in df.columns
        else df.withColumn(_ORIGIN, F.lit(None).cast("bigint"))
    )


def _require_accepted(table: Table, validated_df: DataFrame) -> None:
    require_empty(
        validated_df.filter(~accepted()), f"Rows break the rules of {table.name}"
    )


def _append_or_quarantine(
    change: Change, table: Table, validated_df: DataFrame
) -> DataFrame:
    destination = F.when(accepted(), table.name).otherwise(table.quarantine)
    output_columns = [*table.columns, *{_ORIGIN} & set(validated_df.columns)]
    columns_by_table = {
        table.name: output_columns,
        table.quarantine: [*output_columns, REJECT_REASON],
    }
    return change.append_routed(validated_df, destination, columns_by_table)[table.name]
