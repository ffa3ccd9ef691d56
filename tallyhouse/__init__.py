"""Spark accounting jobs for a hotel and an online shop."""

__version__ = "0.1.0"
