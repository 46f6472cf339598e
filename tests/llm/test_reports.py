"""Compare the reports with reference SQL on the smallest sample tables plus edge-case rows."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockhouse.llm import plain_sql, queries
from tests.compare import assert_same_table

EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -1},
        {"doc_id": -2, "text": ""},
        {"doc_id": -3, "text": "\n\n\n\n"},
    ],
    "pages": [
        {"page_id": -1},
        *({"page_id": page_id, "html": "é" * 500} for page_id in (-2, -3, -4)),
    ],
    "embeddings": [
        {"vec_id": -50},
        *(
            {"vec_id": -100 * i, "embedding": [x] * 64}
            for i, x in enumerate([None, float("inf"), 0.0], start=1)
        ),
    ],
}


@pytest.fixture(scope="module")
def corpus_dir(data_root, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, extra_rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "exact_copies",
        "near_copies",
        "nearest_vectors",
        "repeated_lines",
    ],
)
def test_report_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in EDGE_CASE_ROWS:
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{corpus_dir}/{table}.parquet'"
            )
        expected = connection.sql(plain_sql.text(name)).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, corpus_dir).toArrow(), expected)
