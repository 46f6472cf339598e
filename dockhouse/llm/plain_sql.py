"""Independent reference implementations of selected corpus reports in plain DuckDB SQL."""

from pathlib import Path


def text(report: str) -> str:
    """Load the SQL equivalent of a function in ``queries``. The statement reads its input tables by name."""
    return (Path(__file__).parent / "sql" / f"{report}.sql").read_text(encoding="utf-8")
