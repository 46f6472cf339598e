from concurrent.futures import ThreadPoolExecutor

import pytest

from dockhouse import (
    CsvFormat,
    Database,
    ExportFormat,
    Journal,
    JsonFormat,
    Loader,
    OnError,
    Stage,
)
from dockhouse.functions.documents import value_at
from dockhouse.functions.fields import typed_field
from dockhouse.plans.recovery import restore_before
from dockhouse.queries.inputs import read_table
from dockhouse.schemas import TRIP_SCHEMA
from dockhouse.sources.formats import create_format
from dockhouse.sources.loader import LoadError
from dockhouse.sources.unload import unload_csv
from dockhouse.storage import Folder
from tests.compare import assert_same_rows
from tests.helpers import create_df, corrupt_gzip_file, stopping, write_files

# The malformed records are synthetic test data.
FILES = {"a.csv.gz": ["1,one", "", "1,one"], "b.csv": ["2,two", "x,bad", "3"]}
VALID_ROWS = [(1, "one"), (1, "one"), (2, "two")]
REJECTED_ROWS = [
    ("b.csv", "x,bad", "bad_value", "id"),
    ("b.csv", "3", "field_count", None),
]


@pytest.fixture
def loader_with(database, stage, tmp_path):
    write_files(tmp_path, FILES)

    def create_loader(**options) -> Loader:
        return Loader(
            database.create_table("words", "id bigint, word string"), stage, **options
        )

    return create_loader


def assert_loaded_once(loader: Loader) -> None:
    assert_same_rows(loader.target.read(), VALID_ROWS)
    assert_same_rows(loader.rejects.read().drop("load_id"), REJECTED_ROWS)
    counts_df = loader.history.read().select(
        "file_path", "record_count", "rejected_count", "row_count"
    )
    assert_same_rows(counts_df, [("a.csv.gz", 2, 0, 2), ("b.csv", 3, 2, 1)])


def test_rerun_skips_loaded_files(loader_with, tmp_path):
    assert loader_with().load() == 2
    corrupt_gzip_file(tmp_path / "a.csv.gz")
    assert loader_with().load() == 0
    assert_loaded_once(loader_with())


def test_pattern_reads_only_matching_files_and_force_reloads(loader_with, tmp_path):
    corrupt_gzip_file(tmp_path / "a.csv.gz")
    loader = loader_with()
    loader.load(pattern=r".*[.]csv")
    loader.load(pattern=r".*[.]csv", force=True)
    assert_same_rows(loader.target.read(), [(2, "two")] * 2)


def test_load_commits_in_batches_and_compacts_only_history(loader_with, monkeypatch):
    monkeypatch.setattr("dockhouse.sources.loader._LOADS_PER_COMPACTION", 2)
    loader = loader_with(files_per_commit=1)
    assert loader.load() == 2
    assert_same_rows(loader.history.read().select("load_id"), [(1,), (2,)])
    assert (
        list(loader.target.file_sizes()) == ["1", "2"]
        and len(loader.history.read().inputFiles()) == 1
    )
    assert_loaded_once(loader)


@pytest.mark.parametrize("moves", range(1, 6))
def test_load_is_exactly_once_after_crash_at_any_step(loader_with, moves):
    with stopping(Folder, "move_to", after=moves):
        loader_with().load()
    loader_with().load()
    assert_loaded_once(loader_with())


def test_new_catalog_discovers_existing_tables_and_load_history(
    spark, loader_with, database, stage
):
    loader_with().load()
    reopened_db = Database(spark, f"{database.name}_again", database.folder.path)
    loader = Loader(reopened_db.create_table("words", "id bigint, word string"), stage)
    assert loader.load() == 0
    assert_loaded_once(loader)


def test_replacing_table_resets_load_history(loader_with, database):
    loader_with().load()
    database.create_table("words", "id bigint, word string", replace=True)
    loader_with().load()
    assert_loaded_once(loader_with())


def test_skipped_file_adds_no_rows_and_can_be_retried(loader_with, tmp_path):
    loader = loader_with(on_error=OnError.SKIP_FILE)
    loader.load()
    assert_same_rows(loader.target.read(), VALID_ROWS[:2])
    write_files(tmp_path, {"b.csv": ["2,two"]})
    assert loader.load() == 1
    assert_same_rows(loader.target.read(), VALID_ROWS)


@pytest.mark.parametrize("files_per_commit", [1, 100])
def test_abort_loads_nothing(loader_with, files_per_commit):
    loader = loader_with(on_error=OnError.ABORT, files_per_commit=files_per_commit)
    with pytest.raises(LoadError, match="b.csv"):
        loader.load()
    assert loader.target.read().isEmpty() and loader.history.read().isEmpty()


@pytest.mark.parametrize(
    ("moves", "interrupted"), [(3, False), (4, False), (3, True), (4, True), (5, True)]
)
def test_load_into_versioned_table_recovers_from_crash(
    database, stage, tmp_path, moves, interrupted
):
    """The load crashes before moving its data, before logging the statement, or after logging it."""
    write_files(tmp_path, FILES)
    table = Journal(database).create_table(
        "words", "id bigint, word string", split_by="id % 2"
    )
    with stopping(Folder, "move_to", after=moves):
        Loader(table, stage).load()
    if interrupted:
        table.journal.set_retention(5)
    Loader(table, stage).load()
    assert_loaded_once(Loader(table, stage))
    assert_same_rows(database.read("words"), VALID_ROWS)


def test_restored_table_loads_only_missing_files(database, stage, tmp_path):
    write_files(tmp_path, FILES)
    journal = Journal(database)
    table = journal.create_table("words", "id bigint, word string")
    Loader(table, stage).load("a.csv.gz")
    truncate_statement = table.truncate()
    Loader(table, stage).load()
    restore_before(journal, "words", truncate_statement)
    assert database.read("words_loads").count() == 1
    assert Loader(journal.table("words"), stage).load() == 1
    assert_loaded_once(Loader(journal.table("words"), stage))


@pytest.mark.parametrize("moves", range(1, 5))
def test_replay_is_exactly_once_after_crash_at_any_step(loader_with, tmp_path, moves):
    loader = loader_with()
    (tmp_path / "c.csv").write_bytes(b"5,x,\n6,six,,\nx,caf\xe9\n")
    loader.load()
    (tmp_path / "c.csv").write_bytes(b"")
    lenient_format = CsvFormat(null_words=["x"], trailing_delimiter=True)
    with stopping(Folder, "move_to", after=moves):
        loader.replay(lenient_format)
    loader.replay(lenient_format)
    assert_same_rows(loader.target.read(), [*VALID_ROWS, (None, "bad"), (5, "x")])
    rejects_df = loader.rejects.read().select("file_path", "reject_reason")
    assert_same_rows(
        rejects_df,
        [("b.csv", "field_count"), ("c.csv", "field_count"), ("c.csv", "bad_utf8")],
    )


def test_csv_export_round_trips(spark, database, data_root):
    trips_df = read_table(spark, str(data_root / "sf0.01"), "trips")
    stage = Stage.create(database, "exports")
    unload_csv(trips_df, stage, "trips")
    loader = Loader(database.create_table("trips", TRIP_SCHEMA), stage, ExportFormat())
    loader.load()
    assert_same_rows(loader.target.read(), trips_df.replace("", None))


@pytest.mark.parametrize("skip", [False, True])
def test_byte_order_mark_is_handled_consistently_on_every_line(spark, database, skip):
    stage = Stage.create(database, "landing")
    stage.put(
        create_df(
            spark,
            "file_path string, line_no bigint, line string",
            [("f", n, "\ufeff7") for n in (1, 2)],
        )
    )
    formats = {
        "bigint": CsvFormat(skip_byte_order_mark=skip),
        "variant": JsonFormat(skip_byte_order_mark=skip),
    }
    for data_type, file_format in formats.items():
        loader = Loader(
            database.create_table(data_type, f"value {data_type}"), stage, file_format
        )
        assert loader.validate().count() == (0 if skip else 2)


def test_source_text_is_preserved_when_variant_cannot_represent_document(spark):
    documents = ["1e400", "1" * 42, '"\\ud800"', "0." + "1" * 40]
    lines_df = create_df(
        spark, "line string", [(line,) for line in [*documents, '{"plain": 1.5}']]
    )
    source_text_df = JsonFormat().documents(lines_df).select("source_text")
    assert_same_rows(source_text_df, [(text,) for text in [*documents, None]])


def test_validation_loads_nothing(loader_with):
    loader = loader_with()
    assert_same_rows(loader.validate(), REJECTED_ROWS)
    assert loader.target.read().isEmpty() and loader.history.read().isEmpty()


def test_select_maps_fields_to_target_columns(loader_with):
    loader = loader_with(select={"word": f"upper({typed_field(1)})"})
    loader.load("b.csv")
    assert_same_rows(loader.target.read(), [(None, "2"), (None, "X"), (None, "3")])
    with pytest.raises(ValueError, match="no columns named"):
        loader_with(select={"other": typed_field(1)})


def test_load_files_picks_up_late_arriving_file(
    spark, loader_with, tmp_path, monkeypatch
):
    monkeypatch.delattr(Stage, "list")
    loader = loader_with()
    paths_df = create_df(
        spark, "file_path string", [("b.csv",), ("b.csv",), ("later.csv",), (None,)]
    )
    assert loader.load_files(paths_df) == 1
    write_files(tmp_path, {"later.csv": ["9,nine"]})
    assert loader.load_files(paths_df) == 1
    assert_same_rows(loader.target.read(), [(2, "two"), (9, "nine")])


def test_named_formats(database, stage, tmp_path):
    write_files(
        tmp_path, {"p.txt": ["1|a,b"], "j.json": ['[1, {"a": null}]', "[]", "2"]}
    )
    create_format(database, "piped", CsvFormat("|"))
    create_format(database, "elements", JsonFormat(strip_outer_array=True))
    words_table = database.create_table("words", "id bigint, word string")
    documents_table = database.create_table("documents", "v variant")
    Loader(words_table, stage, "piped").load("p.txt")
    Loader(documents_table, stage, "elements").load("j.json")
    assert_same_rows(words_table.read(), [(1, "a,b")])
    assert_same_rows(
        documents_table.read().selectExpr("to_json(v)"),
        [("1",), ('{"a":null}',), ("2",)],
    )


def test_text_exceeding_varchar_length_is_rejected(database, stage, tmp_path):
    write_files(tmp_path, {"codes.csv": ["ab", "abc"]})
    loader = Loader(database.create_table("codes", "code varchar(2)"), stage)
    loader.load()
    assert_same_rows(loader.target.read(), [("ab",)])
    assert_same_rows(
        loader.rejects.read().select("record_text", "reject_column"), [("abc", "code")]
    )


def test_non_utf8_csv_is_rejected(loader_with, tmp_path):
    (tmp_path / "latin.csv").write_bytes("4,café\n".encode("latin-1"))
    rejects_df = loader_with().validate("latin.csv")
    assert_same_rows(
        rejects_df, [("latin.csv", "4,caf\N{REPLACEMENT CHARACTER}", "bad_utf8", None)]
    )


def test_loader_skips_files_loaded_by_another_session(
    spark, loader_with, database, tmp_path
):
    loader = loader_with()
    loader.load("b.csv")
    assert loader.load("b.csv") == 0
    other_session = spark.newSession()
    table = Database(other_session, database.name, database.folder.path).table("words")
    Loader(table, Stage(other_session, str(tmp_path))).load()
    assert loader.load() == 0
    assert_loaded_once(loader)


def test_concurrent_loads_on_shared_loader_are_serialized(loader_with):
    loader = loader_with()
    with ThreadPoolExecutor() as pool:
        assert sorted(pool.map(loader.load, ["", ""])) == [0, 2]
    assert_loaded_once(loader)


@pytest.mark.parametrize(
    "documents",
    [
        ['{"id": 1, "ID": "two", "nested": {"a": 1, "A": 2}}', '{"Id": 3}'],
        [
            '{"": 1, "a.b": {}, "a b,;{}()=`": [[]], "value": null, "typed_value": [{}], "é": "\\u0000"}'
        ],
        [
            '{"id": 0.1234567890123456789012345}',
            '{"id": 123456789012345678901234}',
            '{"id": 2.5}',
        ],
        ['{"id": 2.5}', '{"id": 7}', '{"id": 1e2}', '{"id": "7.5"}', '{"id": true}'],
        ['{"id": 2.5}', '{"id": 7}'],
        ['{"id": "7.5"}', '{"id": "1e2"}', '{"id": " 1"}'],
        ['{"ID": 1}'],
        ["null"],
        ["{}"],
        ["[null]", "[]"],
    ],
)
def test_stored_variants_match_parsed_source_lines(
    database, stage, tmp_path, documents
):
    """Spark shreds keys shared by a file's documents into separate Parquet columns."""
    write_files(tmp_path, {"documents.json": documents * 3})
    table = database.create_table("documents", "document variant")
    Loader(table, stage, JsonFormat()).load()
    parsed_df = JsonFormat().documents(stage.read())
    id_exprs = [
        value_at("document", "$.id", data_type)
        for data_type in ("bigint", "double", "string")
    ]
    for projection in (["to_json(document)"], id_exprs):
        assert_same_rows(
            table.read().selectExpr(*projection), parsed_df.selectExpr(*projection)
        )
