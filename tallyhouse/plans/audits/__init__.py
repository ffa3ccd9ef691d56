"""Data quality checks that validate the source tables against the declared rules."""
