import gzip
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dockhouse import Database, Stage
from dockhouse.sources import stages
from dockhouse.sources.unload import read_unloaded_csv, unload_csv
from tests.compare import assert_same_rows, rows
from tests.helpers import create_df, corrupt_gzip_file, write_files

LINE_SCHEMA = "file_path string, line_no bigint, line string"


def get_local_path(stage: Stage) -> Path:
    return Path(stage.folder.path.removeprefix("file:"))


def test_reads_stage_directory_or_single_file(stage, tmp_path):
    write_files(
        tmp_path,
        {"a/x y.csv": ["1"], "a/b/50%+[z].csv.gz": ["2", ""], "ab/w.csv": ["3"]},
    )
    assert stage.read().count() == 4
    assert_same_rows(
        stage.list("a/").select("file_path"), [("a/x y.csv",), ("a/b/50%+[z].csv.gz",)]
    )
    assert rows(stage.read("a/b/50%+[z].csv.gz").select("line")) == [("2",), ("",)]
    assert stage.read("nothing").count() == 0


def test_listing_does_not_open_files(stage, tmp_path):
    corrupt_gzip_file(tmp_path / "a.csv.gz")
    listing_df = stage.list_with_staging_times()
    assert rows(listing_df.select("file_path", F.isnotnull("staged_at"))) == [
        ("a.csv.gz", True)
    ]


def test_rejects_missing_stage_path_traversal_and_unmanaged_put(spark, stage, tmp_path):
    with pytest.raises(FileNotFoundError):
        Stage(spark, str(tmp_path / "mistyped")).list()
    with pytest.raises(ValueError, match="leads out"):
        stage.read("../elsewhere")
    with pytest.raises(ValueError, match="managed"):
        stage.put(create_df(spark, LINE_SCHEMA, []))


def test_stage_lookup_by_name_is_case_insensitive(database, tmp_path):
    Stage.create(database, "Landing", str(tmp_path))
    assert get_local_path(Stage.named(database, "LANDING")) == tmp_path
    with pytest.raises(LookupError):
        Stage.named(database, "other")


@pytest.mark.parametrize("name", ["big.txt", "big.txt.gz"])
def test_parallel_write_to_single_file_preserves_line_order(
    spark, database, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    stage = Stage.create(database, "landing")
    lines_df = spark.range(50_000).selectExpr(
        f"'{name}' AS file_path", "-id AS line_no", "string(id) AS line"
    )
    stage.put(lines_df)
    file_bytes = (get_local_path(stage) / name).read_bytes()
    expected = [str(number) for number in reversed(range(50_000))]
    assert (
        gzip.decompress(file_bytes) if name.endswith(".gz") else file_bytes
    ).decode().splitlines() == expected
    assert [row.line for row in stage.read().collect()] == expected
    assert not any((get_local_path(stage) / "_pieces").iterdir())


def test_put_confines_paths_to_stage_and_does_not_overwrite(spark, database):
    stage = Stage.create(database, "landing")
    names = [
        "../up.csv",
        "a//b.csv",
        "_uploads/x.parquet",
        "t._COPYING_",
        "plain.zst",
        "100%",
    ]
    stage.put(create_df(spark, LINE_SCHEMA, [(name, 1, "first") for name in names]))
    stage.put(create_df(spark, LINE_SCHEMA, [(name, 1, "second") for name in names]))
    assert_same_rows(stage.read(), [(name, "first") for name in names])
    assert_same_rows(stage.read_listed(stage.list()), stage.read())


def test_copy_between_stages_preserves_line_order(database, stage, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    numbers = [str(number) for number in range(5000)]
    write_files(tmp_path, {"in/a.csv": numbers, "b.json": ["{}"]})
    managed_stage = Stage.create(database, "uploads")
    managed_stage.put_files(stage, "csv", pattern=".*[.]csv")
    assert rows(managed_stage.read()) == [
        ("csv/in/a.csv.gz", number) for number in numbers
    ]


def test_large_listing_reads_only_listed_files(stage, tmp_path):
    write_files(tmp_path, {f"{n}.csv": [str(n)] for n in range(5)})
    corrupt_gzip_file(tmp_path / "unchosen.csv.gz")
    lines_df = stage.read_listed(stage.list().filter("file_path < '3'"), max_named=2)
    assert_same_rows(lines_df, [(f"{n}.csv", str(n)) for n in range(3)])
    assert len(lines_df.inputFiles()) == 3


def test_lines_query_reads_only_requested_files_despite_special_characters(
    spark, stage, tmp_path
):
    names = [
        "top.csv",
        "a/x y,z.csv",
        "a/{b,c}/50%+[z]*?.csv.gz",
        "a/back\\slash`tick'.csv",
        "a/${user}.csv",
    ]
    write_files(
        tmp_path,
        {name: [name] for name in [*names, "a/unnamed.csv", "a/b/50%+zzz.csv.gz"]},
    )
    assert_same_rows(
        spark.sql(stage.lines_query(names, max_named=2)),
        [(name, name) for name in names],
    )


def test_put_preserves_leading_byte_order_mark(spark, database):
    stage = Stage.create(database, "landing")
    bom = stages.BYTE_ORDER_MARK
    files = {
        "a.csv": [f"{bom}1", f"{bom}2", "3"],
        "b.csv.gz": [bom],
        "c.csv": [bom * 2],
        "d.csv": ["", bom],
    }
    lines = [
        (name, line_no, line)
        for name, file_lines in files.items()
        for line_no, line in enumerate(file_lines)
    ]
    stage.put(create_df(spark, LINE_SCHEMA, lines))
    for actual_df in (stage.read(), spark.sql(stage.lines_query(files))):
        assert_same_rows(actual_df, [(name, line) for name, _, line in lines])


def test_oversized_file_is_repartitioned(stage, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "_MIN_TASK_BYTES", 1000)
    monkeypatch.setattr(type(stage.spark.sparkContext), "defaultParallelism", 8)
    write_files(
        tmp_path, {"big.csv.gz": [str(n) for n in range(10_000)], "small.csv": ["x"]}
    )
    partition_sizes = [
        size for _, size in rows(stage.read().groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 10_001 and max(partition_sizes) < 2_000


TEXTS = (
    st.none()
    | st.text(min_size=1)
    | st.text('a ,"\\\r\n\t#\0﻿', min_size=1)
    | st.just("NULL")
)
# Reset datetime.fold: it appears in the repr but is not part of the wall-clock value.
TIMES = st.none() | st.datetimes(datetime(1, 1, 1)).map(
    lambda timestamp: timestamp.replace(fold=0)
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(TEXTS, st.none() | st.floats(), TIMES, TEXTS),
        min_size=40,
        max_size=40,
    )
)
def test_csv_unload_round_trip(spark, records):
    schema = "first string, number double, time timestamp_ntz, last string"
    stage = Stage.create(Database.scratch(spark), "exports")
    unload_csv(create_df(spark, schema, records), stage, "out")
    assert sorted(map(repr, rows(read_unloaded_csv(stage, "out", schema)))) == sorted(
        map(repr, records)
    )
