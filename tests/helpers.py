"""Helpers for building test inputs, inspecting query plans and injecting failures."""

import gzip
import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


class Stopped(Exception):
    """Raised to simulate a job failure."""


class ShuffleMetrics(NamedTuple):
    rows: int
    columns: int


def create_df(spark: SparkSession, schema_ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples or dicts."""
    schema = StructType.fromDDL(schema_ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_files(directory: Path, files: dict[str, list[str]]) -> None:
    for name, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)


def corrupt_gzip_file(path: Path) -> None:
    """Overwrite a gzip file with invalid data so that any job reading it fails."""
    path.write_bytes(b"\x1f\x8b this is not gzip, and long enough to say so")


def final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_metrics(df: DataFrame) -> list[ShuffleMetrics]:
    """Execute the query and return write metrics for each shuffle. A reused exchange is listed once per use."""

    def walk_plan(node) -> Iterator[ShuffleMetrics]:
        name = node.nodeName()
        if name == "Exchange":
            yield ShuffleMetrics(
                node.metrics().apply("shuffleRecordsWritten").value(),
                node.output().size(),
            )
        if name == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        elif name == "ReusedExchange":
            yield from walk_plan(node.child())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def has_cartesian_join(df: DataFrame) -> bool:
    """Return whether the plan contains a nested loop join or a Cartesian product."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "NestedLoopJoin" in plan or "CartesianProduct" in plan


@contextmanager
def stopping(owner: type, method: str, after: int = 0) -> Iterator[None]:
    """Inject a failure into ``method`` once it has been called ``after`` times, and assert that the block raises."""
    original_method = getattr(owner, method)
    call_counter = itertools.count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) == after:
            raise Stopped("Stopped")
        return original_method(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="Stopped"
    ):
        patch.setattr(owner, method, call_or_fail)
        yield
