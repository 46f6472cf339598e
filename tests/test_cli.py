from dockhouse import cli
from tests.compare import assert_same_rows, rows
from tests.helpers import write_files
from tests.odd_rows import make_observation, make_trip_line


def run(database, command: str, *args) -> None:
    cli.main(
        [
            command,
            "--database",
            database.name,
            "--location",
            database.folder.path,
            *map(str, args),
        ]
    )


def test_setup_report_and_subset_task_end_to_end(database, tmp_path):
    weather = [
        make_observation("2014-01-20T13:05:00Z"),
        make_observation("2014-01-20T13:55:00Z"),
    ]
    trips = [
        make_trip_line(),
        make_trip_line(tripduration=60, starttime="2014-01-21 00:00:00"),
    ]
    write_files(tmp_path, {"trips/a.csv.gz": trips, "weather/a.json": weather})
    run(database, "setup", "--stage", tmp_path)
    run(database, "setup", "--stage", tmp_path, "--replace")
    run(database, "age-report", "--stage", tmp_path)
    assert rows(database.read("minutes_by_age")) == [(7.0, 39, 3)]
    view = database.read("trip_weather")
    summary_df = view.selectExpr("avg(tripduration) / 60", "count(*)", "count(weather)")
    assert rows(summary_df) == [(7.0, 3, 2)]

    run(database, "subset", "--first", "2014-01-20 24:00:00", "--last", "2014-01-22")
    for run_no in (1, 1, 2):
        run(database, "subset-task", "--run-no", run_no)
    assert rows(database.read("subset_durations_by_age")) == [(60, 39)] * 2


def test_pipe_and_incremental_task(database, tmp_path, capsys):
    for seconds in (60, 120):
        write_files(
            tmp_path, {f"{seconds}.csv": [make_trip_line(tripduration=seconds)]}
        )
        run(database, "pipe", "--stage", tmp_path)
        run(database, "feed-task")
    assert_same_rows(database.read("feed_durations_by_age"), [(60, 39), (120, 39)])

    write_files(tmp_path, {"late.csv": [make_trip_line()]})
    run(database, "pipe-status", "--stage", tmp_path)
    output = capsys.readouterr().out.replace(" ", "")
    assert "|loaded|2|2|" in output and "|pending|1|0|" in output

    old_location = database.table("piped_trips").location().path
    database.table("piped_trips").truncate()
    run(database, "unused-folders")
    assert capsys.readouterr().out.splitlines() == [old_location]


def test_pipe_loads_from_notifications_and_compacts_separately(
    database, tmp_path, capsys
):
    write_files(
        tmp_path / "stage",
        {
            f"{seconds}.csv": [make_trip_line(tripduration=seconds)]
            for seconds in (1, 2)
        },
    )
    write_files(
        tmp_path / "notices",
        {"a.json": ['{"file_path": "1.csv"}', '{"file_path": "gone.csv"}', "{"]},
    )
    run(
        database,
        "pipe",
        "--stage",
        tmp_path / "stage",
        "--notices",
        tmp_path / "notices",
    )
    assert database.read("piped_trips").count() == 1
    run(database, "pipe-refresh", "--stage", tmp_path / "stage")
    run(database, "compact")
    run(database, "inventory")
    output = capsys.readouterr().out
    assert output.startswith(
        "1 files loaded\n2 files merged"
    ) and "|trip_pipe|pipe|NULL|2|" in output.replace(" ", "")


def test_query_command_saves_result_as_table(database, odd_dir):
    run(database, "query", "trips_quality_checks", odd_dir)
    assert database.read("trips_quality_checks").count() == 6
