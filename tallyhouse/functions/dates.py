"""Calendar arithmetic on wall-clock timestamps.

Timestamps are timezone-naive, so results do not depend on the session time zone. Differences count
calendar boundaries crossed rather than elapsed time, because that is how nights are billed: a stay
from 23:00 to 01:00 is one night.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal; a plain date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def current_time(as_of: datetime | None = None) -> Column:
    """Return the run timestamp: `as_of` if given, otherwise the current local time."""
    return F.localtimestamp() if as_of is None else timestamp_literal(as_of)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(truncate_to_day(timestamp), "month")


def days_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count day boundaries from `start` to `end`; negative if `end` is on an earlier day."""
    return F.datediff(end, start)


def months_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count month boundaries from `start` to `end`."""
    return years_crossed(start, end) * 12 + F.month(end) - F.month(start)


def years_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count year boundaries from `start` to `end`; 31 December to 1 January counts as one."""
    return F.year(end) - F.year(start)


def add_years(timestamp: ColumnOrName, years: int) -> Column:
    """Add whole years, preserving the time of day; 29 February may become the 28th."""
    return F.timestamp_add("YEAR", F.lit(years), timestamp)


def add_weeks(timestamp: ColumnOrName, weeks: int) -> Column:
    """Add whole weeks, preserving the time of day."""
    return F.timestamp_add("WEEK", F.lit(weeks), timestamp)


def same_day(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Check whether two timestamps fall on the same date."""
    return truncate_to_day(left) == truncate_to_day(right)


def is_on_or_before(timestamp: ColumnOrName, day: date) -> Column:
    """Check whether `timestamp` is on or before `day`, in a form that allows predicate pushdown."""
    return as_column(timestamp) < timestamp_literal(day + timedelta(days=1))


def date_sequence(start_date: date, count: int, step: int = 1) -> Column:
    """Return an array of `count` dates from `start_date`, `step` days apart."""
    end_date = start_date + timedelta(days=(count - 1) * step)
    return F.sequence(
        F.lit(start_date), F.lit(end_date), F.make_dt_interval(F.lit(step))
    )
