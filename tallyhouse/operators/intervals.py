"""Sweep-line operators for half-open time intervals: gaps, overlaps, conflicts and slot assignment.

None of them compares all pairs of intervals within a key, and their cost is independent of interval
duration. Every interval must start before it ends; adjacent intervals do not overlap.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.chains import resolve_chains
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.running import (
    lead_value,
    last_non_null,
    max_before,
    running_count,
    with_running_measures,
)
from tallyhouse.operators.slices import LAST_SLICE, SLICE, slice_budget, with_slices
from tallyhouse.sources.scratch import materialize, new_scratch_folder

# Number of consecutive start and end events that share a join key in `find_overlaps`.
EVENTS_PER_BLOCK = 32
# A key needs more rows than this to justify an extra conflict resolution pass.
MIN_ROWS_PER_PASS = 20_000

_PENDING_COLUMNS = ("key", "group", "id", "start", "end")


@dataclass(frozen=True)
class IntervalColumns:
    """Column names of an interval table: unique id, resource key, start time and end time."""

    id: str
    key: str
    start: str
    end: str


def find_gaps(df: DataFrame, span: IntervalColumns) -> DataFrame:
    """Return the gaps between each key's intervals as `gap_start` and `gap_end`."""
    intervals = df.select(span.key, span.id, span.start, span.end)
    with_max_end = with_running_measures(
        intervals, [span.key], [span.start, span.id], gap_start=max_before(span.end)
    )
    return with_max_end.filter(F.col("gap_start") < F.col(span.start)).select(
        span.key, "gap_start", F.col(span.start).alias("gap_end")
    )


def find_overlaps(df: DataFrame, span: IntervalColumns) -> DataFrame:
    """Return all pairs of overlapping intervals per key, as the structs `earlier` and `later`.

    An initial sweep filters out intervals with no overlap, usually the majority. The remaining
    start and end events are numbered in time order. Each interval is paired with those that start
    between its own two positions, using an equi-join on blocks of positions. The cost scales with
    the output size, and a hot key is distributed across many blocks.
    """
    overlapping = _with_overlap_flag(df, span).filter("_entangled")
    events = _to_boundary_events(
        overlapping, span, F.struct(*df.columns).alias("_interval")
    )
    numbered = number_rows(events, [span.key, "_time", "_opens", span.id], "_at").rows
    starts = numbered.filter("_opens").select(span.id, "_interval", "_at")
    ends = numbered.filter(~F.col("_opens")).select(span.id, F.col("_at").alias("_to"))

    def to_block_id(position: Column) -> Column:
        return F.floor(position / EVENTS_PER_BLOCK)

    first, last = F.col("_at") + 1, F.col("_to") - 1
    ranges_by_block = (
        starts.join(ends, span.id)
        .filter(first <= last)
        .select(
            F.col("_interval").alias("earlier"),
            first.alias("_first"),
            last.alias("_last"),
            F.explode(F.sequence(to_block_id(first), to_block_id(last))).alias(
                "_block"
            ),
        )
    )
    starts_by_block = starts.select(
        F.col("_interval").alias("later"),
        "_at",
        to_block_id(F.col("_at")).alias("_block"),
    )
    in_range = F.col("_at").between(F.col("_first"), F.col("_last"))
    return (
        ranges_by_block.join(starts_by_block, "_block")
        .filter(in_range)
        .select("earlier", "later")
    )


def assign_slots(df: DataFrame, span: IntervalColumns) -> DataFrame:
    """Assign each interval a `slot`, minimizing `slots_needed` per key (interval partitioning).

    The minimum, K, is the key's peak concurrency. The first K intervals each get a new slot.
    The (K + n)-th reuses the slot of the n-th to end, which must have ended by then or the peak
    would be higher. Resolving these predecessor chains gives each interval's slot.
    """
    event_counts = materialize(
        with_running_measures(
            _to_boundary_events(df, span),
            [span.key],
            ["_time", "_opens", span.id],
            _started=running_count(F.col("_opens")),
            _ended=running_count(~F.col("_opens")),
        )
    )
    concurrency = F.col("_started") - F.col("_ended")
    peaks = event_counts.groupBy(span.key).agg(F.max(concurrency).alias("slots_needed"))
    ranks = event_counts.groupBy(span.key, span.id).agg(
        F.max(F.when(F.col("_opens"), F.col("_started"))).alias("_start_rank"),
        F.max(F.when(~F.col("_opens"), F.col("_ended"))).alias("_end_rank"),
    )
    predecessors = lookup(ranks, peaks, [span.key]).withColumn(
        "_follows", F.col("_start_rank") - F.col("slots_needed")
    )
    resolved = resolve_chains(
        predecessors.drop("_start_rank"), span.key, "_end_rank", "_follows"
    )
    slot = F.col("_follows") + F.col("slots_needed")
    return resolved.select(span.id, span.key, "slots_needed", slot.alias("slot"))


def resolve_overlaps(
    df: DataFrame, span: IntervalColumns, min_rows_per_pass: int = MIN_ROWS_PER_PASS
) -> DataFrame:
    """Greedily keep intervals in id order, rejecting any that overlap one already kept.

    Adds `kept` and `displaced_by`, the lowest kept id that the interval overlaps.

    An initial sweep keeps intervals with no overlap. For the rest, a typical key is resolved in
    one pass. A hot key is sliced by id: each pass resolves its first slice and checks the other
    slices, in parallel, against the intervals kept there. Undecided intervals are regrouped so that
    disjoint busy periods are resolved independently. If two passes fail to halve the pending rows,
    the decisions depend on one another, so the slices are resolved sequentially instead.
    """
    intervals = df.select(span.key, span.key, span.id, span.start, span.end).toDF(
        *_PENDING_COLUMNS
    )
    flagged = materialize(
        _with_overlap_flag(intervals, IntervalColumns("id", "key", "start", "end"))
    )
    no_conflict_columns = {
        "kept": F.lit(True),
        "displaced_by": F.lit(None).cast("bigint"),
    }
    resolved_dfs = [
        flagged.filter(~F.col("_entangled")).withColumns(no_conflict_columns)
    ]
    pending = flagged.filter("_entangled").select(*_PENDING_COLUMNS)
    pending_counts = [pending.count()]
    rows_per_slice = max(
        min_rows_per_pass, math.ceil(pending_counts[0] / slice_budget(df))
    )
    while pending_counts[-1] > rows_per_slice:
        grouped = (
            _regroup_by_busy_period(pending) if len(pending_counts) > 1 else pending
        )
        sliced = with_slices(
            grouped, ["group"], ["id"], math.ceil(pending_counts[-1] / rows_per_slice)
        )
        stalled = (
            len(pending_counts) > 2 and 2 * pending_counts[-1] > pending_counts[-3]
        )
        results = (
            _resolve_slices_sequentially(sliced)
            if stalled
            else materialize(_settle_first_slices(sliced))
        )
        resolved_dfs.append(results.filter(F.col("kept").isNotNull()))
        pending = results.filter(F.col("kept").isNull()).select(*_PENDING_COLUMNS)
        pending_counts.append(pending.count())
    if pending_counts[-1]:
        resolved_dfs.append(_resolve_unsliced(pending))
    columns = (
        F.col("id").alias(span.id),
        F.col("key").alias(span.key),
        "kept",
        "displaced_by",
    )
    return reduce(
        DataFrame.union, [results.select(*columns) for results in resolved_dfs]
    )


def _with_overlap_flag(df: DataFrame, span: IntervalColumns) -> DataFrame:
    """Add `_entangled`, which is true if an interval overlaps another with the same key."""
    with_bounds = with_running_measures(
        df,
        [span.key],
        [span.start, span.id],
        _covered=max_before(span.end),
        _next_start=lead_value(span.start),
    )
    has_overlap = (F.col("_covered") > F.col(span.start)) | (
        F.col("_next_start") < F.col(span.end)
    )
    return with_bounds.select(
        *df.columns, has_overlap.eqNullSafe(True).alias("_entangled")
    )


def _resolve_slices_sequentially(sliced: DataFrame) -> DataFrame:
    """Stage slices once and resolve them in order, carrying over kept intervals that may overlap."""
    spark = sliced.sparkSession
    slices_path = new_scratch_folder(spark, "slices")
    results_path = new_scratch_folder(spark, "verdicts")
    sliced.repartition("group", SLICE).write.partitionBy(SLICE).parquet(slices_path)
    staged = spark.read.schema(sliced.schema).parquet(slices_path)

    remaining_window = Window.partitionBy("group").orderBy(F.desc(SLICE))
    min_start = F.min(F.min("start")).over(remaining_window)
    max_end = F.max(F.max("end")).over(remaining_window)
    remaining_bounds = materialize(
        staged.filter(F.col(SLICE) > 0)
        .groupBy("group", SLICE)
        .agg(min_start.alias("since"), max_end.alias("until"))
    )
    may_overlap = (F.col("end") > F.col("since")) & (F.col("start") < F.col("until"))
    accepted = staged.select(*_PENDING_COLUMNS).limit(0)
    for index in range((remaining_bounds.agg(F.max(SLICE)).first()[0] or 0) + 1):
        in_slice = F.col(SLICE) == index
        carried_over = (
            accepted.join(remaining_bounds.filter(in_slice), "group")
            .filter(may_overlap)
            .select(*_PENDING_COLUMNS)
        )
        results = _resolve_unsliced(
            staged.filter(in_slice).select(*_PENDING_COLUMNS).union(carried_over)
        )
        results.write.parquet(f"{results_path}/{index}")
        saved_results = spark.read.schema(results.schema).parquet(
            f"{results_path}/{index}"
        )
        accepted = saved_results.filter("kept").select(*_PENDING_COLUMNS)
    # Deduplicate carried-over intervals, which are kept again and produce identical rows.
    return (
        spark.read.schema(results.schema)
        .parquet(results_path, recursiveFileLookup=True)
        .distinct()
    )


def _resolve_unsliced(pending: DataFrame) -> DataFrame:
    return _settle_first_slices(
        pending.withColumns({SLICE: F.lit(0), LAST_SLICE: F.lit(0)})
    )


def _regroup_by_busy_period(pending: DataFrame) -> DataFrame:
    """Split groups into busy periods (gaps and islands), each keyed by its first interval's id."""
    window_args = (["group"], ["start", "id"])
    with_max_end = materialize(
        with_running_measures(pending, *window_args, covered_until=max_before("end"))
    )
    period_start_id = F.when(F.col("covered_until") > F.col("start"), None).otherwise(
        F.col("id")
    )
    periods = with_running_measures(
        with_max_end, *window_args, period=last_non_null(period_start_id)
    )
    return materialize(
        periods.withColumn("group", F.col("period")).select(*_PENDING_COLUMNS)
    )


def _settle_first_slices(sliced: DataFrame) -> DataFrame:
    """Run one conflict resolution pass. `kept` is null for intervals deferred to a later pass."""

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key = None
        for batch in batches:
            columns = [
                column.cast(pa.int64()).to_numpy().tolist() for column in batch.columns
            ]
            displaced_by = []
            for _, group, interval_id, start, end, in_first_slice, slice_id in zip(
                *columns
            ):
                if (group, slice_id) != current_key:
                    # Kept intervals are disjoint, so these parallel lists all stay in time order.
                    current_key = (group, slice_id)
                    starts = []
                    ends = []
                    ids = []
                low = bisect_right(ends, start)
                high = bisect_left(starts, end)
                displaced_by.append(min(ids[low:high], default=None))
                if in_first_slice and low == high:
                    starts.insert(low, start)
                    ends.insert(low, end)
                    ids.insert(low, interval_id)
            yield batch.append_column(
                "displaced_by", pa.array(displaced_by, pa.int64())
            )

    # Replicate each group's first slice to every slice (`lane`), where it is processed first.
    in_first_slice = F.col(SLICE) == 0
    target_slices = F.when(in_first_slice, F.sequence(F.lit(0), LAST_SLICE)).otherwise(
        F.array(SLICE)
    )
    replicated = sliced.select(
        *_PENDING_COLUMNS,
        in_first_slice.alias("leading"),
        F.explode(target_slices).alias("lane"),
    )
    return (
        replicated.repartition("group", "lane")
        .sortWithinPartitions("group", "lane", "id")
        .mapInArrow(
            resolve_partition, f"{replicated.schema.toDDL()}, displaced_by bigint"
        )
        .filter(~F.col("leading") | (F.col("lane") == 0))
        .withColumn(
            "kept",
            F.when(F.col("displaced_by").isNotNull(), False).when(
                F.col("leading"), True
            ),
        )
    )


def _to_boundary_events(
    df: DataFrame, span: IntervalColumns, *payload: Column
) -> DataFrame:
    """Explode intervals into start and end events (`_time`, `_opens`); ends sort first on ties."""
    events = F.array(
        F.struct(F.col(span.start).alias("_time"), F.lit(True).alias("_opens")),
        F.struct(F.col(span.end).alias("_time"), F.lit(False).alias("_opens")),
    )
    return df.select(span.key, span.id, *payload, F.inline(events))
