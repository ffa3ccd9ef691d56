"""Data quality audits that find the source rows a load would reject, grouped by rule type.

Unlike a load, an audit is read-only and reports every rule that a row violates.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import catalog
from tallyhouse.functions.money import total
from tallyhouse.hotel.cancellations import find_log_discrepancies
from tallyhouse.operators.constraints import (
    Before,
    ForeignKey,
    InRange,
    MaxLength,
    OneOf,
    Positive,
    Required,
    Rule,
    find_primary_key_violations,
)
from tallyhouse.plans.outcomes import union_tables
from tallyhouse.plans.parents import resolve_rule
from tallyhouse.sources.schemas import FEEDS, SCHEMAS, get_key_column
from tallyhouse.sources.tables import SourceDir, SourceTables


def _filter_applicable_rules(table_name: str, rules: Iterable[Rule]) -> list[Rule]:
    return [rule for rule in rules if rule.column in SCHEMAS[table_name]]


# Validation rules per source table. Customer columns come from two sources. Tables stored in a
# source database already satisfy its NOT NULL and column size constraints.
SOURCE_RULES: Mapping[str, Sequence[Rule]] = {
    "contacts": [*catalog.CONTACTS.rules, *catalog.CUSTOMERS.rules_of(MaxLength)],
    "customer_profiles": _filter_applicable_rules(
        "customer_profiles", catalog.CUSTOMERS.rules
    ),
    "customer_addresses": catalog.ADDRESSES.rules,
    "room_structures": catalog.ROOM_STRUCTURES.rules_of(InRange, OneOf, Positive),
    "rooms": catalog.ROOMS.rules_of(OneOf, ForeignKey),
    "bookings": catalog.BOOKINGS.rules_of(ForeignKey, Before),
    "booking_updates": catalog.BOOKING_UPDATES.rules_of(Required),
    "booking_payments": catalog.PAYMENTS.rules,
    "cancelled_bookings": catalog.CANCELLATIONS.rules,
    "products": [
        *catalog.PRODUCTS.rules_of(MaxLength),
        InRange("quantity", *catalog.SMALLINT),
        InRange("unit_price", *catalog.SMALLMONEY),
    ],
    "shop_orders": catalog.ORDERS.rules,
    "purchases": catalog.PURCHASES.rules,
}


def audit_required_columns(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find nulls in required columns."""
    findings = {}
    for name, df, rules in _iter_tables_with_rules(spark, source_dir, Required):
        violation_exprs = [F.when(rule.violated(), rule.column) for rule in rules]
        findings[name] = (
            _find_violations(df, rules)
            .select(
                _row_id(name), F.explode(F.array(*violation_exprs)).alias("column_name")
            )
            .filter(F.isnotnull("column_name"))
        )
    return (
        union_tables(findings)
        .groupBy("table_name", "column_name", "row_id")
        .agg(F.count("*").alias("row_count"))
    )


def audit_type_bounds(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find string length and numeric range violations, with the maximum per column and row id."""
    findings = {}
    for name, df, rules in _iter_tables_with_rules(
        spark, source_dir, MaxLength, InRange
    ):
        violation_exprs = [
            F.struct(
                F.when(rule.violated(), rule.column).alias("column_name"),
                total(rule.measured()).alias("found"),
            )
            for rule in rules
        ]
        findings[name] = (
            _find_violations(df, rules)
            .select(_row_id(name), F.inline(F.array(*violation_exprs)))
            .filter(F.isnotnull("column_name"))
        )
    return (
        union_tables(findings)
        .groupBy("table_name", "column_name", "row_id")
        .agg(F.count("*").alias("row_count"), F.max("found").alias("max_found"))
    )


def audit_allowed_values(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Count rows per distinct value in the categorical columns, and flag the allowed values."""
    findings = {}
    for name, df, rules in _iter_tables_with_rules(spark, source_dir, OneOf):
        value_exprs = [
            F.struct(
                F.lit(rule.column).alias("column_name"),
                F.col(rule.column).alias("found_value"),
                (~rule.violated().eqNullSafe(True)).alias("allowed"),
            )
            for rule in rules
        ]
        findings[name] = df.select(F.inline(F.array(*value_exprs)))
    group_cols = ["table_name", "column_name", "found_value"]
    return (
        union_tables(findings)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), F.bool_and("allowed").alias("allowed"))
    )


def audit_row_checks(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find non-positive prices and payments, and out-of-order dates."""
    findings = {}
    for name, df, (rule,) in _iter_tables_with_rules(spark, source_dir, Positive):
        findings[name] = df.filter(rule.violated()).select(
            _row_id(name),
            F.lit("positive").alias("check_name"),
            F.col(rule.column).alias("amount"),
        )
    for name, df, (rule,) in _iter_tables_with_rules(spark, source_dir, Before):
        findings[name] = df.filter(rule.violated()).select(
            _row_id(name),
            F.lit("date_order").alias("check_name"),
            F.col(rule.column).alias("start_time"),
            F.col(rule.later).alias("end_time"),
        )
    return union_tables(findings).distinct()


def audit_primary_keys(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find null or duplicate primary keys in the feeds."""
    tables = SourceTables(spark, source_dir)
    return union_tables(
        {
            name: find_primary_key_violations(tables[name], get_key_column(name)).toDF(
                "key_value", "row_count"
            )
            for name in FEEDS
        }
    )


def audit_foreign_keys(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find foreign key values with no parent row, and count the orphaned rows for each."""
    tables = SourceTables(spark, source_dir)
    findings = {}
    for name, df, foreign_keys in _iter_tables_with_rules(
        spark, source_dir, ForeignKey
    ):
        orphan_dfs = []
        for fk in (resolve_rule(tables, rule) for rule in foreign_keys):
            key_counts = df.groupBy(fk.column).agg(F.count("*").alias("row_count"))
            orphan_dfs.append(
                fk.orphans(key_counts, tables[fk.parent]).select(
                    F.lit(fk.column).alias("column_name"),
                    F.col(fk.column).alias("missing_id"),
                    F.lit(fk.parent).alias("parent_table"),
                    "row_count",
                )
            )
        findings[name] = reduce(DataFrame.unionByName, orphan_dfs)
    return union_tables(findings)


def reconcile_cancellation_log(spark: SparkSession, source_dir: SourceDir) -> DataFrame:
    """Find discrepancies between the bookings table and the cancellation log."""
    tables = SourceTables(spark, source_dir)
    return find_log_discrepancies(tables["bookings"], tables["cancelled_bookings"])


def _iter_tables_with_rules(
    spark: SparkSession, source_dir: SourceDir, *rule_types: type
) -> Iterable[tuple[str, DataFrame, list[Rule]]]:
    """Yield (name, DataFrame, matching rules) for each source table with rules of these types."""
    tables = SourceTables(spark, source_dir)
    for name, all_rules in SOURCE_RULES.items():
        if rules := [rule for rule in all_rules if isinstance(rule, rule_types)]:
            yield name, tables[name], rules


def _find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(
        reduce(lambda left, right: left | right, (rule.violated() for rule in rules))
    )


def _row_id(table_name: str):
    return F.col(get_key_column(table_name)).alias("row_id")
