"""Hotel reporting jobs."""
