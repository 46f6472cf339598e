"""Test streaming jobs with out-of-order input and restarts against the DuckDB reference SQL."""

import os
import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockhouse import (
    CsvFormat,
    Database,
    IncrementalTask,
    Loader,
    Pipe,
    Stage,
    Table,
    Task,
)
from dockhouse.operators.history import StatementLog
from dockhouse.queries import plain_sql
from dockhouse.queries.inputs import TABLE_SCHEMAS, read_table, stream_table, table_path
from dockhouse.schemas import TRIP_SCHEMA
from dockhouse.streaming import sinks
from dockhouse.streaming.replica import Replica
from dockhouse.streaming.trip_feed import (
    ArrivalDelays,
    BikeSessions,
    DistinctTrips,
    HourlyDepartures,
)
from dockhouse.streaming.weather_feed import LatestCityWeather, TripWeatherJoin
from dockhouse.tables.table import partition_by_day, partition_by_hash
from tests.compare import assert_same_rows, rows, run_sql
from tests.helpers import (
    ShuffleMetrics,
    Stopped,
    final_plan,
    create_df,
    get_shuffle_metrics,
    corrupt_gzip_file,
    stopping,
    write_files,
)
from tests.odd_rows import make_trip_line

NUM_BATCHES = 3


def write_input_batch(
    source_dir: str, table_name: str, input_dir: Path, batch_index: int
) -> None:
    table = pq.read_table(table_path(source_dir, table_name))
    shuffled_indices = random.Random(table_name).sample(range(len(table)), len(table))
    table_dir = Path(table_path(str(input_dir), table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.take(shuffled_indices[batch_index::NUM_BATCHES]),
        table_dir / f"{batch_index}.parquet",
    )


def crash_before_checkpoint(job):
    """Return the job, patched to fail after writing a batch but before committing its checkpoint."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise Stopped("Stopped")

    job.process = process_then_fail
    return job


@pytest.mark.parametrize(
    ("query", "kind", "tables", "writes"),
    [
        ("stream_trip_dedup", DistinctTrips, ["feed_lines"], 2),
        ("stream_station_hourly_departures", HourlyDepartures, ["feed_lines"], 3),
        ("stream_arrival_delay", ArrivalDelays, ["feed_lines"], 3),
        ("stream_bike_sessions", BikeSessions, ["feed_lines"], 3),
        ("stream_latest_city_weather", LatestCityWeather, ["weather_lines"], 2),
        (
            "stream_trip_weather_join",
            TripWeatherJoin,
            ["feed_lines", "weather_lines"],
            5,
        ),
        ("stream_history_replica", Replica, ["trip_changes"], 1),
    ],
)
def test_results_are_independent_of_order_and_restarts(
    spark, database, odd_dir, tmp_path, query, kind, tables, writes
):
    def create_job(target_database: Database = database):
        if kind is Replica:
            log = StatementLog(read_table(spark, odd_dir, "table_statements"))
            return Replica(target_database, "replica", log, TRIP_SCHEMA)
        return kind(target_database)

    def write_and_stream_batch(batch_index: int):
        for name in tables:
            write_input_batch(odd_dir, name, tmp_path, batch_index)
        streams = [stream_table(spark, str(tmp_path), name) for name in tables]
        return (
            TripWeatherJoin.combined(*streams)
            if kind is TripWeatherJoin
            else streams[0]
        )

    with pytest.raises(Exception, match="Stopped"):
        crash_before_checkpoint(create_job()).catch_up(write_and_stream_batch(0))
    with stopping(Table, "adopt", after=writes - 1):
        create_job().catch_up(write_and_stream_batch(1))
    resumed_job = create_job(
        Database(spark, f"{database.name}_again", database.folder.path)
    )
    resumed_job.catch_up(write_and_stream_batch(2))
    expected = run_sql(plain_sql.text(query), odd_dir)
    assert_same_rows(resumed_job.read().select(*expected.column_names), expected)


def test_late_trip_merges_two_sessions(spark, database):
    job = BikeSessions(database)
    base_time = datetime(2014, 1, 31, 23, 30)

    def process_trips(batch_id: int, *minute_offsets: int) -> list:
        lines = [
            (
                "f",
                m,
                make_trip_line(starttime=base_time + timedelta(minutes=m)),
                base_time,
            )
            for m in minute_offsets
        ]
        schema = (
            "file_path string, line_no bigint, line string, staged_at timestamp_ntz"
        )
        job.process(create_df(spark, schema, lines), batch_id)
        return sorted(row.trip_count for row in job.read().collect())

    assert process_trips(1, 0, 60, 91) == [1, 1, 1]
    assert process_trips(2, 30, 60) == [1, 3]


def test_sinks_auto_compact_and_detect_lost_checkpoint(spark, database, monkeypatch):
    monkeypatch.setattr(sinks, "_BATCHES_PER_COMPACTION", 3)
    schema = "n bigint, at timestamp_ntz"
    dedup_sink = sinks.DeduplicatedTable(
        database, "seen", schema, ["n"], partition_by_hash("n", buckets=1)
    )
    upsert_sink = sinks.UpsertTable(
        database, "total", "n bigint", "SELECT sum(n) AS n FROM {rows}"
    )
    records = [(n, datetime(2014, n, 1) if n > 1 else None) for n in range(1, 6)]
    for batch_id in range(1, 6):
        upsert_sink.upsert(
            dedup_sink.add_new(create_df(spark, schema, records[:batch_id]), batch_id),
            batch_id,
        )
    assert rows(database.read("total")) == [(15,)]
    assert (
        len(dedup_sink.table.read().inputFiles()),
        upsert_sink.updates.batches(),
    ) == (3, [4, 5])
    with pytest.raises(RuntimeError, match="checkpoint went back"):
        upsert_sink.upsert(spark.range(1).toDF("n"), 1)


def create_small_replica(database: Database) -> Replica:
    """Create a replica whose statement log maps versions 1 to 5 to table 'a' and version 6 to table 'b'."""
    statements = [
        *((version, "a") for version in range(1, 6)),
        (6, "b"),
        (7, "*"),
        (8, None),
        (None, "a"),
    ]
    log = StatementLog(
        create_df(database.spark, "version bigint, table_name string", statements)
    )
    return Replica(database, "replica", log, "value string")


def apply_changes(replica: Replica, batch_id: int, *changes: tuple) -> None:
    schema = "row_id bigint, version bigint, change_type string, value string"
    replica.process(create_df(replica.database.spark, schema, changes), batch_id)


def test_already_merged_rows_are_read_without_shuffle(database):
    replica = create_small_replica(database)
    apply_changes(
        replica, 1, (1, 1, "insert", "x"), (2, 1, "insert", "y"), (2, 3, "delete", None)
    )
    assert "Exchange" not in final_plan(replica.read())
    assert rows(replica.read()) == [("a", 1, 1, "x")]

    apply_changes(replica, 2, (1, 4, "insert", None), (2, 2, "insert", "late"))
    assert rows(replica.read()) == [("a", 1, 4, None)]
    replica.rows.compact()
    assert "Exchange" not in final_plan(replica.read())
    assert rows(replica.read()) == [("a", 1, 4, None)]

    apply_changes(replica, 3, (1, 5, "delete", None), (2, 5, "insert", "back"))
    assert rows(replica.read()) == [("a", 2, 5, "back")]


@pytest.mark.parametrize("restarted", [False, True])
def test_earlier_read_does_not_see_unmerged_batches(database, restarted):
    replica = create_small_replica(database)
    apply_changes(replica, 1, (1, 1, "insert", "old"))
    snapshot_df = replica.read()
    apply_changes(
        create_small_replica(database) if restarted else replica,
        2,
        (1, 2, "insert", "new"),
    )
    assert rows(snapshot_df) == [("a", 1, 1, "old")]
    assert rows(replica.read()) == [("a", 1, 2, "new")]


@pytest.mark.parametrize("step", ["replace_partitions", "register", "adopt"])
def test_interrupted_second_batch_is_merged_on_retry(database, step):
    replica = create_small_replica(database)
    apply_changes(replica, 1, (1, 1, "insert", "old"))
    with stopping(Table, step):
        apply_changes(replica, 2, (1, 2, "insert", "new"))
    assert rows(replica.read()) == [("a", 1, 1, "old")]
    apply_changes(create_small_replica(database), 2, (1, 2, "insert", "new"))
    assert rows(replica.read()) == [("a", 1, 2, "new")]


def test_merge_on_read_still_applies_after_file_compaction(database):
    replica = create_small_replica(database)
    apply_changes(replica, 1, (1, 1, "insert", "old"))
    apply_changes(replica, 2, (1, 2, "insert", "new"))
    replica.rows.updates.compact()
    assert replica.rows.updates.batches() == [2]
    assert (
        rows(replica.read())
        == rows(create_small_replica(database).read())
        == [("a", 1, 2, "new")]
    )


@pytest.mark.parametrize("cuts", [[], [0], [1, 4]])
def test_replica_handles_null_duplicate_and_uncommitted_changes(database, cuts):
    changes = [
        (None, 1, "insert", "old"),
        *[(1, 2, "insert", None)] * 2,
        (2, 3, "delete", None),
        (None, 2, "insert", "new"),
        (1, 1, "insert", "old"),
        (2, 2, "insert", "late"),
        (2, 6, "insert", ""),
        (3, 1, "insert", "old"),
        (3, 2, None, "untyped"),
        *((1, version, "delete", None) for version in (7, 8, 9, None)),
    ]
    replica = create_small_replica(database)
    for batch_id, (start, end) in enumerate(
        pairwise([0, *cuts, len(changes)]), start=1
    ):
        apply_changes(replica, batch_id, *changes[start:end])
    assert_same_rows(
        replica.read(), [("a", None, 2, "new"), ("a", 1, 2, None), ("b", 2, 6, "")]
    )


def test_replica_shuffles_one_flat_change_per_key_per_task(spark, database):
    changes_df = spark.range(0, 4000, 1, 4).selectExpr(
        "IF(id % 2 = 0, 'a', 'b') AS table_name",
        "id % 2 AS row_id",
        "id AS version",
        "IF(id % 3 = 0, 'insert', 'delete') AS change_type",
        "string(id) AS value",
    )
    merged_df = spark.sql(create_small_replica(database).rows.merge, rows=changes_df)
    assert get_shuffle_metrics(merged_df) == [
        ShuffleMetrics(rows=8, columns=len(changes_df.columns))
    ]
    assert_same_rows(merged_df.select("row_id", "value"), [(0, "3998"), (1, "3999")])


def test_replica_resolves_columns_by_name(spark, database):
    replica = create_small_replica(database)
    schema = (
        "value string, unwanted int, change_type string, version bigint, row_id bigint"
    )
    replica.process(create_df(spark, schema, [("x", 0, "insert", 2, 9)]), 1)
    assert rows(replica.read()) == [("a", 9, 2, "x")]


def test_lookup_prunes_partitions_to_batch_dates(spark, database):
    table = database.create_table(
        "times", "at timestamp_ntz", split_by=partition_by_day("at")
    )
    table.append(
        create_df(
            spark,
            "at timestamp_ntz",
            [(datetime(2014, 1, day),) for day in range(1, 23)],
        )
    )
    pruned_df = table.read_around(
        create_df(
            spark,
            "at timestamp_ntz",
            [(datetime(2014, 1, 1),), (datetime(2014, 1, 22),)],
        )
    )
    assert len(pruned_df.inputFiles()) == pruned_df.count() == 2


def test_redelivered_lines_are_deduplicated(spark, database):
    job = HourlyDepartures(database)
    for batch_id, staged_at in enumerate(
        [datetime(2014, 1, 31), datetime(2014, 3, 1)], start=1
    ):
        lines = [("f", 1, make_trip_line(), staged_at), ("f", 2, "no trip", staged_at)]
        job.process(create_df(spark, TABLE_SCHEMAS["trip_lines"], lines), batch_id)
    assert (
        job.read().first().departures
        == job.lines.intake.rejects.table.read().count()
        == 1
    )


@pytest.fixture
def pipe(database, stage) -> Pipe:
    return Pipe(
        "number_pipe",
        Loader(database.create_table("numbers", "n bigint, load_id bigint"), stage),
    )


def test_running_pipe_ingests_files_on_arrival(pipe, stage, tmp_path):
    write_files(tmp_path, {"1.csv.gz": ["1", "bad"]})
    query = pipe.start(stage.arrivals(), every="100 milliseconds")
    try:
        query.processAllAvailable()
        corrupt_gzip_file(tmp_path / "1.csv.gz")
        write_files(tmp_path, {"_arriving": ["2"]})
        (tmp_path / "_arriving").rename(tmp_path / "2.csv")
        query.processAllAvailable()
    finally:
        query.stop()
    write_files(tmp_path, {"3.csv": ["3"]})
    status_df = pipe.status().select("file_path", "status", "row_count")
    assert_same_rows(
        status_df,
        [("1.csv.gz", "loaded", 1), ("2.csv", "loaded", 1), ("3.csv", "pending", 0)],
    )
    assert (pipe.refresh(), pipe.refresh()) == (1, 0)
    pipe.catch_up(stage.arrivals())
    assert_same_rows(pipe.read().select("n"), [(1,), (2,), (3,)])
    assert pipe.loader.rejects.read().count() == 1


def test_persisted_pipes_load_same_path_from_different_stages(database, tmp_path):
    table = database.create_table("numbers", "n bigint")
    write_files(tmp_path, {"east/1.csv": ["1|"], "west/1.csv": ["2|"]})
    for name in ("east", "west"):
        stage = Stage.create(database, f"{name}_stage", str(tmp_path / name))
        Pipe.create(name, Loader(table, stage, CsvFormat("|", trailing_delimiter=True)))
    assert [
        Pipe.named(database, name).refresh() for name in ("east", "west", "east")
    ] == [1, 1, 0]
    assert_same_rows(table.read(), [(1,), (2,)])


def test_pipe_ingests_file_with_old_modification_time(pipe, stage, tmp_path):
    write_files(tmp_path, {"new.csv": ["1"]})
    pipe.catch_up(stage.arrivals())
    write_files(tmp_path, {"old.csv": ["2"]})
    os.utime(tmp_path / "old.csv", (1e9, 1e9))
    pipe.catch_up(stage.arrivals())
    assert_same_rows(pipe.read().select("n"), [(1,), (2,)])


def test_pipe_batch_replay_is_idempotent(pipe, stage, tmp_path):
    write_files(tmp_path, {"1.csv": ["1"]})
    with pytest.raises(Exception, match="Stopped"):
        crash_before_checkpoint(pipe).catch_up(stage.arrivals())
    Pipe(pipe.name, pipe.loader).catch_up(stage.arrivals())
    assert rows(pipe.read().select("n")) == [(1,)]


def test_incremental_task_processes_each_load_exactly_once(database, pipe, tmp_path):
    source = pipe.loader.target
    target = database.create_table("doubled", "n bigint")
    task = IncrementalTask(source, target, lambda df: df.selectExpr("2 * n"))
    write_files(tmp_path, {"1.csv": ["1"]})
    pipe.refresh()
    with stopping(Table, "adopt"):
        task.run()
    assert task.run() and not task.run()
    write_files(tmp_path, {"2.csv": ["2"]})
    pipe.refresh()
    source.compact()
    assert task.run()
    assert_same_rows(target.read(), [(2,), (4,)])


def test_non_incremental_task_appends_on_each_run_but_not_on_retry(spark, database):
    source = database.store("source", spark.range(2))
    target = database.create_table("target", "n bigint")
    task = Task(source, target, lambda df: df)
    for run_id in (1, 2, 2):
        task.run(run_id)
    assert task.target.read().count() == 4


def test_drop_all_resets_checkpoints(database, pipe, stage, tmp_path):
    write_files(tmp_path, {"1.csv": ["1"]})
    pipe.catch_up(stage.arrivals())
    database.drop_all()
    recreated_pipe = Pipe(
        pipe.name, Loader(database.create_table("numbers", "n bigint"), stage)
    )
    recreated_pipe.catch_up(stage.arrivals())
    assert rows(recreated_pipe.read()) == [(1,)]
