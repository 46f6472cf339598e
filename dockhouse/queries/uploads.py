"""Queries that stage, inspect and load manually uploaded CSV and JSON files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.functions.documents import (
    array_elements,
    json_type,
    object_members,
    value_at,
)
from dockhouse.functions.fields import typed_field, is_full_match
from dockhouse.operators.json_shape import profile_key_presence
from dockhouse.queries.inputs import read_table, create_database_with_stage
from dockhouse.sources.formats import CsvFormat, JsonFormat, create_format
from dockhouse.sources.loader import Loader
from dockhouse.sources.stages import Stage
from dockhouse.storage import materialize
from dockhouse.tables.database import Database

SEVEN_STRING_SCHEMA = ", ".join(f"c{position} string" for position in range(1, 8))

# Match gzipped CSV files at least two directories deep, and a specific file name in any directory.
GZIP_CSV_PATTERN = r".*/.*/.*[.]csv[.]gz"
FIRST_RESULT_PATTERN = r"(.*/)?result00001[.]csv[.]gz"


def stage_put_gzip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all uploads to a new stage as gzip files and report each file's line count and sizes.

    Nothing is parsed or repaired: blank lines, malformed records and invalid UTF-8 are preserved byte for byte.
    """
    lines_df = read_table(spark, data_dir, "upload_lines").withColumn(
        "line", F.col("line").cast("binary")
    )
    stage = Stage.create(Database.scratch(spark), "uploads")
    stage.put(
        lines_df.unionByName(read_table(spark, data_dir, "category_lines")),
        compress=True,
    )
    uncompressed_stats_df = (
        stage.read()
        .groupBy("file_path")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(F.octet_length("line") + 1).alias("plain_bytes"),
        )
    )
    return uncompressed_stats_df.join(stage.list(), "file_path").selectExpr(
        "file_path AS staged_path", "line_count", "plain_bytes", "stored_bytes"
    )


def stage_select_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select fields 2, 7 and 8 of every uploaded record without defining a table."""
    _, stage = create_database_with_stage(read_table(spark, data_dir, "upload_lines"))
    field_exprs = [
        f"{typed_field(position)} AS field_{position}" for position in (2, 7, 8)
    ]
    return CsvFormat().split(stage.read()).selectExpr("file_path", *field_exprs)


def copy_column_then_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load field 2 of one file into the first column, then load the other matching files in full.

    Both loads share the table's load history, so the second skips the file that is already loaded.
    """
    database, stage = create_database_with_stage(
        read_table(spark, data_dir, "upload_lines")
    )
    table = database.create_table("uploads", SEVEN_STRING_SCHEMA)
    Loader(table, stage, select={"c1": typed_field(2)}).load(
        pattern=FIRST_RESULT_PATTERN
    )
    Loader(table, stage).load(pattern=GZIP_CSV_PATTERN)
    return table.read()


def copy_pattern_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rows after a load by pattern, after a rerun, and after a forced rerun."""
    database, stage = create_database_with_stage(
        read_table(spark, data_dir, "upload_lines")
    )
    loader = Loader(
        database.create_table("uploads", f"{SEVEN_STRING_SCHEMA}, file_path string"),
        stage,
    )
    force_by_phase = {"after_first": False, "after_repeat": False, "after_forced": True}
    count_dfs = []
    for phase, force in force_by_phase.items():
        loader.load(pattern=GZIP_CSV_PATTERN, force=force)
        file_counts_df = (
            loader.target.read().groupBy("file_path").agg(F.count("*").alias(phase))
        )
        count_dfs.append(materialize(file_counts_df))
    files_df = stage.list().selectExpr(
        "file_path", f"{is_full_match('file_path', GZIP_CSV_PATTERN)} AS matched"
    )
    return reduce(
        lambda left, right: left.join(right, "file_path", "left"), count_dfs, files_df
    ).fillna(0)


def copy_json_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded JSON into a table of documents, using a named strict format.

    Top-level arrays, scalars and nulls are also documents and load as one row each. If conversion to
    variant might be lossy, the source text is stored alongside the document.
    """
    database, stage = create_database_with_stage(
        read_table(spark, data_dir, "category_lines")
    )
    create_format(database, "strict_json", JsonFormat())
    table = database.create_table(
        "categories", "category variant, source_text string, file_path string"
    )
    Loader(
        table,
        stage,
        "strict_json",
        {"category": "document", "source_text": "source_text"},
    ).load()
    member_count_expr = f"array_size(coalesce(map_values({object_members('document')}), {array_elements('document')}))"
    return (
        table.read()
        .withColumnRenamed("category", "document")
        .selectExpr(
            "file_path",
            "coalesce(source_text, to_json(document)) AS category",
            f"{json_type('document')} AS json_type",
            f"CAST({member_count_expr} AS BIGINT) AS member_count",
            f"{value_at('document', '$.id', 'bigint')} AS category_id",
        )
    )


def json_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON records that the strict format accepts or rejects, by file and reject reason."""
    records_df = JsonFormat().examine(read_table(spark, data_dir, "category_lines"))
    validation_status = F.coalesce("reject_reason", F.lit("accepted")).alias("verdict")
    return records_df.groupBy("file_path", validation_status).agg(
        F.count("*").alias("record_count")
    )


def json_outer_array_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode top-level arrays into one row per element, leaving other documents unchanged."""
    documents_df = JsonFormat(strip_outer_array=True).documents(
        read_table(spark, data_dir, "category_lines")
    )
    return documents_df.selectExpr(
        "file_path",
        "element_index",
        f"{json_type('document')} AS json_type",
        f"{value_at('document', '$.id', 'bigint')} AS category_id",
        f"{value_at('document', '$.label', 'string')} AS label",
    )


def json_null_or_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each top-level key is populated, null or missing."""
    return profile_key_presence(
        JsonFormat().documents(read_table(spark, data_dir, "category_lines"))
    )
