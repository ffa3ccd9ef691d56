from decimal import Decimal

from pyspark.sql import functions as F

from tallyhouse.functions import dates, money, text
from tests.support import at, collect_tuples


def evaluate(spark, *columns):
    aliased = [column.alias(f"c{index}") for index, column in enumerate(columns)]
    return collect_tuples(spark.range(1).select(aliased))[0]


def test_date_diffs_count_calendar_boundaries_not_elapsed_units(spark):
    period = dates.timestamp_literal(at("2023-12-31 23:00")), dates.timestamp_literal(
        at("01-01 01:00")
    )
    diff_fns = (dates.days_crossed, dates.months_crossed, dates.years_crossed)
    assert evaluate(spark, *[diff_fn(*period) for diff_fn in diff_fns]) == (1, 1, 1)
    assert evaluate(spark, *[diff_fn(*period[::-1]) for diff_fn in diff_fns]) == (
        -1,
        -1,
        -1,
    )


def test_date_addition_preserves_time_of_day_across_leap_days_and_dst(spark):
    leap_day = dates.timestamp_literal(at("2000-02-29 10:00"))
    before_dst = dates.timestamp_literal(at("03-03 02:30"))
    shifted = evaluate(
        spark, dates.add_years(leap_day, 1), dates.add_weeks(before_dst, 1)
    )
    assert shifted == (at("2001-02-28 10:00"), at("03-10 02:30"))


def test_is_one_of_ignores_only_case_and_trailing_spaces(spark):
    inputs = [F.lit(value).cast("string") for value in ("m ", " M", "M\t", "", None)]
    matches = evaluate(spark, *[text.is_one_of(value, ["M", "F"]) for value in inputs])
    assert matches == (True, False, False, False, None)


def test_length_counts_code_points_without_trailing_spaces(spark):
    assert evaluate(spark, text.stored_length(F.lit(" 😀é  "))) == (3,)


def test_concat_treats_null_as_empty_string(spark):
    assert evaluate(spark, text.concat_values(F.lit(1), F.lit(None))) == ("1",)


def test_amount_rounds_half_away_from_zero_and_returns_null_on_overflow_or_nan(spark):
    inputs = (1.00005, -1.00005, 1e15, float("nan"))
    amounts = evaluate(spark, *[money.amount(F.lit(value)) for value in inputs])
    assert amounts == (Decimal("1.0001"), Decimal("-1.0001"), None, None)
