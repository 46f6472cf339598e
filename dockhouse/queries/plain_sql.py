"""Independent reference implementations of the queries in plain DuckDB SQL.

``sql/<query>.sql`` reads the input tables by name. Its first line may declare dependencies on
relations in ``sql/shared``, such as ``-- uses: observations``. A name like ``fields_of_trip_lines``
resolves to ``shared/fields.sql`` with ``trip_lines`` substituted for ``$table``.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of the queries that have an exact SQL equivalent."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def text(query_name: str) -> str:
    """Return a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    query = _read(_SQL_DIR / f"{query_name}.sql", ctes)
    if not ctes:
        return query
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)"


def _read(path: Path, ctes: dict[str, str], table_name: str = "") -> str:
    """Read a query from a file, recursively adding its dependencies to ``ctes``."""
    query = path.read_text(encoding="utf-8").strip().replace("$table", table_name)
    if query.startswith(_USES_PREFIX):
        header, _, query = query.partition("\n")
        for cte_name in header.removeprefix(_USES_PREFIX).replace(",", " ").split():
            if cte_name not in ctes:
                stem, _, source_table = cte_name.partition("_of_")
                ctes[cte_name] = _read(
                    _SQL_DIR / "shared" / f"{stem}.sql", ctes, source_table
                )
    return query
