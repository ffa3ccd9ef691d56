"""Reporting jobs for the shop."""
