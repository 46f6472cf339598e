"""External table definition and reports for order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.sources.external import ExternalColumn, ExternalTable
from dockhouse.sources.stages import Stage
from dockhouse.tables.database import Database

# Paths encode the order date, region and division, e.g. external_table/1996/11/30/cell_4_7_00001.csv.
ORDER_DATE = ExternalColumn.of_path(
    "l_orderdate", "date", "translate(substr(file_path, 16, 10), '/-', '-/')"
)
REGION = ExternalColumn.of_path("l_region", "bigint", "substr(file_path, 32, 1)")
DIVISION = ExternalColumn.of_path("l_division", "bigint", "substr(file_path, 34, 1)")

# Order line schema. The date in the path is authoritative; field 11 is a redundant copy.
ORDER_LINE = [
    ExternalColumn.of_field("l_orderkey", "bigint", 1),
    ExternalColumn.of_field("l_productkey", "bigint", 2),
    ExternalColumn.of_field("l_suppkey", "bigint", 3),
    ExternalColumn.of_field("l_linenumber", "bigint", 4),
    ExternalColumn.of_field("l_quantity", "decimal(12,2)", 5),
    ExternalColumn.of_field("l_extendedprice", "decimal(12,2)", 6),
    ExternalColumn.of_field("l_discount", "decimal(12,2)", 7),
    ExternalColumn.of_field("l_tax", "decimal(12,2)", 8),
    ExternalColumn.of_field("l_returnflag", "varchar(1)", 9),
    ExternalColumn.of_field("l_linestatus", "varchar(1)", 10),
    ExternalColumn.of_field("l_orderdate1", "date", 11),
    ORDER_DATE,
    ExternalColumn.of_field("l_commitdate", "date", 12),
    ExternalColumn.of_field("l_receiptdate", "date", 13),
    ExternalColumn.of_field("l_shipinstruct", "varchar(25)", 14),
    ExternalColumn.of_field("l_shipmode", "varchar(10)", 15),
    ExternalColumn.of_field("l_comment", "varchar(44)", 16),
]

# Spark computes avg of low-precision decimals using doubles, which can misround ties in the last digit.
_SUPPLIER_TOTALS = [
    "sum(l_quantity) AS sum_quantity",
    "CAST(sum(l_discount) / count(l_discount) AS DECIMAL(16, 6)) AS avg_discount",
]


def create_order_lines_table(
    database: Database, stage: Stage, name: str = "order_lines"
) -> ExternalTable:
    """Create or replace the external table of order lines over a stage."""
    return ExternalTable.create(database, name, stage, ORDER_LINE)


def add_region_and_division(table: ExternalTable) -> None:
    table.add_column(REGION, DIVISION)


def supplier_totals(order_lines: DataFrame) -> DataFrame:
    """Return the total quantity and mean discount per supplier."""
    return order_lines.groupBy("l_suppkey").agg(*map(F.expr, _SUPPLIER_TOTALS))


def define_daily_supplier_totals(table: ExternalTable, name: str) -> None:
    """Define a view over the external table's name with each supplier's lines and totals per day."""
    table.database.create_view(
        name,
        f"""SELECT l_orderdate, l_suppkey, count(*) AS line_count, {", ".join(_SUPPLIER_TOTALS)}
            FROM {table.database.qualified(table.name)} GROUP BY l_orderdate, l_suppkey""",
    )


def revenue_rollup(order_lines: DataFrame) -> DataFrame:
    """Roll up discounted revenue by day, region and division; ``group_level`` is the number of grouping columns."""
    group_cols = [ORDER_DATE.name, REGION.name, DIVISION.name]
    # Pre-aggregate so that the rollup does not duplicate every order line once per level.
    base_totals = order_lines.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.expr("sum(l_extendedprice * (1 - l_discount)) AS revenue"),
    )
    rollup_df = base_totals.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id()))
        .cast("bigint")
        .alias("group_level"),
        F.sum("lines").alias("line_count"),
        F.sum("revenue").alias("revenue"),
    )
    return rollup_df.select("group_level", *group_cols, "line_count", "revenue")


def audit_files(table: ExternalTable) -> DataFrame:
    """Report each file's path validity, record count, field count mismatches and order date mismatches."""
    expected_field_count = sum(not column.from_path for column in table.columns)
    path_ok = (
        "l_orderdate IS NOT NULL AND l_region IS NOT NULL AND l_division IS NOT NULL"
    )
    by_file = table.records().groupBy(
        "file_path", "l_orderdate", F.expr(path_ok).alias("path_ok")
    )
    return by_file.agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("field_count") != expected_field_count).alias("ragged_count"),
        F.expr("count_if(l_orderdate1 <> l_orderdate) AS misfiled_count"),
    )
