"""Parquet-backed catalog tables with atomic writes, so an interrupted job leaves no partial changes."""
