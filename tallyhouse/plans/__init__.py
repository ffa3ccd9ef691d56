"""Runnable reports and jobs. Each reads tables from `source_dir` and returns a DataFrame.

Jobs also publish tables to the database at `target_dir` and read their results back from it.
Without a `target_dir`, they do a dry run in the application's scratch directory.
"""

from datetime import datetime

# Timestamp of the source extract. Used as the default `as_of` so that results are reproducible.
EXTRACT_TIME = datetime(2024, 1, 28, 10, 30)
