"""Continuous ingestion, periodic tasks, and tables maintained by streaming jobs."""
