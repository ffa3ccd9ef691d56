"""Maintenance jobs that update or delete rows in stored tables.

They read the current tables from `source_dir` and commit the updated tables to `target_dir`.
To run a job in place, list the target as the first source. Jobs that ingest the update feed
behave like loads instead: they read from the target's tables once those exist.
"""
