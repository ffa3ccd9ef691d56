from datetime import datetime, timedelta
from decimal import Decimal

from tallyhouse.cli import build_parser, run
from tallyhouse.sources.database import Database


def test_parses_options_into_typed_parameters():
    command = "reprice_rooms here there --room-types Single Mega --factor 0.95"
    args = build_parser().parse_args(command.split())
    assert args.source_dir == ["here", "there"]
    assert (args.room_types, args.factor) == (["Single", "Mega"], Decimal("0.95"))


def test_as_of_defaults_to_current_time():
    args = build_parser().parse_args(["booking_ledger", "here"])
    assert abs(args.as_of - datetime.now()) < timedelta(minutes=1)


def test_job_publishes_tables_and_writes_result(spark, messy, target, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--target-dir",
        target,
        "--as-of",
        "2023-02-01T10:30",
        "--output",
        output_path,
    ]
    run(spark, build_parser().parse_args(["daily_cancellation_sweep", messy, *options]))

    assert Database(spark, target).has_run("sweep 2023-02-01T10:30:00")
    assert spark.read.parquet(output_path).count() == 600


def test_report_prints_to_stdout_without_output_path(spark, messy, capsys):
    run(spark, build_parser().parse_args(["stock_levels", messy]))
    assert "closing_stock" in capsys.readouterr().out
