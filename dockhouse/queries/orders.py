"""Queries on order files that are read in place through an external table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockhouse.analytics import orders
from dockhouse.queries.inputs import (
    read_table,
    split_by_staging_time,
    create_database_with_stage,
)
from dockhouse.sources.external import DailyMaterialization, ExternalTable
from dockhouse.storage import materialize

REPORT_DAY_FILTER = "l_orderdate = DATE '1996-11-30'"
REPORT_PARTITION_FILTER = f"{REPORT_DAY_FILTER} AND l_region = 4 AND l_division = 7"
FIRST_REFRESH_AT = "1996-12-02 00:00:00"


def external_orders_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order files as a typed table, deriving the order date from each file path.

    Unlike a load, this keeps every record: a field that is missing or invalid for its type reads as null.
    """
    return _create_refreshed_table(
        read_table(spark, data_dir, "ext_order_lines")
    ).read()


def external_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the table's schema, including the null count of each column."""
    return _create_refreshed_table(
        read_table(spark, data_dir, "ext_order_lines")
    ).describe()


def external_day_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one day's order lines by supplier, scanning only that day's files.

    The supplier key is dropped, so the result may contain duplicate rows.
    """
    table = _create_refreshed_table(read_table(spark, data_dir, "ext_order_lines"))
    return orders.supplier_totals(table.read(REPORT_DAY_FILTER)).drop("l_suppkey")


def external_add_path_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add region and division columns derived from the file paths, and read them."""
    return (
        _create_table_with_path_columns(spark, data_dir)
        .read()
        .select(
            "file_path",
            "l_orderkey",
            "l_linenumber",
            "l_orderdate",
            "l_region",
            "l_division",
        )
    )


def external_cell_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate one (day, region, division) partition by supplier, scanning only its files."""
    return orders.supplier_totals(
        _create_table_with_path_columns(spark, data_dir).read(REPORT_PARTITION_FILTER)
    ).drop("l_suppkey")


def external_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the discounted revenue by day, region and division."""
    return orders.revenue_rollup(
        _create_table_with_path_columns(spark, data_dir).read()
    )


def external_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the files for unexpected paths, wrong field counts and records in the wrong date partition."""
    return orders.audit_files(_create_table_with_path_columns(spark, data_dir))


def external_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show that newly staged files become visible only after a refresh.

    Files staged by ``FIRST_REFRESH_AT`` are present from the start; the rest are added between the
    two refreshes.
    """
    early_df, late_df = split_by_staging_time(
        read_table(spark, data_dir, "ext_order_lines"), FIRST_REFRESH_AT
    )
    table = orders.create_order_lines_table(*create_database_with_stage(early_df))

    def summarize_phase(phase: str) -> DataFrame:
        return table.read().agg(
            F.lit(phase).alias("phase"),
            F.count_distinct("file_path").alias("file_count"),
            F.count("*").alias("row_count"),
            F.sum("l_quantity").alias("sum_quantity"),
        )

    summaries = [summarize_phase("declared")]
    table.refresh()
    summaries.append(summarize_phase("first_refresh"))
    table.stage.put(late_df)
    summaries.append(summarize_phase("files_added"))
    table.refresh()
    summaries.append(summarize_phase("second_refresh"))
    return reduce(DataFrame.union, summaries)


def external_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a SQL view of daily supplier totals before and after a refresh registers new files."""
    early_df, late_df = split_by_staging_time(
        read_table(spark, data_dir, "ext_order_lines"), FIRST_REFRESH_AT
    )
    table = _create_refreshed_table(early_df)
    orders.add_region_and_division(table)
    orders.define_daily_supplier_totals(table, "daily_supplier_totals")
    view_name = table.database.qualified("daily_supplier_totals")
    table.stage.put(late_df)
    stale_df = materialize(spark.sql(f"SELECT 'stale' AS phase, * FROM {view_name}"))
    table.refresh()
    return stale_df.union(spark.sql(f"SELECT 'refreshed', * FROM {view_name}"))


def external_materialize_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental daily materialization twice and report which partitions the second run rewrote."""
    early_df, late_df = split_by_staging_time(
        read_table(spark, data_dir, "ext_order_lines"), FIRST_REFRESH_AT
    )
    table = _create_refreshed_table(early_df)
    materialization = DailyMaterialization(table, "orders_by_day", "l_orderdate")
    materialization.update()
    first_run_df = materialize(
        materialization.table.read()
        .groupBy("l_orderdate")
        .agg(F.count("*").alias("first_count"))
    )
    table.stage.put(late_df)
    table.refresh()
    rewritten_days = materialization.update()
    second_run_df = (
        materialization.table.read()
        .groupBy("l_orderdate")
        .agg(F.count("*").alias("row_count"), F.sum("l_quantity").alias("sum_quantity"))
    )
    return second_run_df.join(first_run_df, "l_orderdate", "left").select(
        "l_orderdate",
        F.coalesce("first_count", F.lit(0)).alias("first_count"),
        "row_count",
        F.col("l_orderdate").isin(rewritten_days).alias("rewritten"),
        "sum_quantity",
    )


def _create_refreshed_table(lines_df: DataFrame) -> ExternalTable:
    table = orders.create_order_lines_table(*create_database_with_stage(lines_df))
    table.refresh()
    return table


def _create_table_with_path_columns(
    spark: SparkSession, data_dir: str
) -> ExternalTable:
    table = _create_refreshed_table(read_table(spark, data_dir, "ext_order_lines"))
    orders.add_region_and_division(table)
    return table
