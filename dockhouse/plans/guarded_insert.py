"""Validate floating-point values and insert them into a decimal table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.tables.database import Database

_DECIMAL_TYPE = "decimal(14,7)"


class GuardedInsert:
    """Append values greater than ``floor`` to the table ``name`` and report a status for each value.

    ``status`` is 'Succeeded.', 'Too Small' (including NaN), 'Failed' if the value overflows the decimal
    column, or null for null input. A failed value does not prevent the others from being inserted.
    """

    def __init__(
        self, database: Database, name: str = "accepted_values", floor: float = 4
    ):
        self.table = database.create_table(name, f"num_col1 {_DECIMAL_TYPE}")
        self.floor = floor

    def insert(self, df: DataFrame, column: str) -> DataFrame:
        """Insert a column's valid values and return ``df`` with ``status``, ``num_col1`` and ``error_text``."""
        value = F.col(column)
        # Spark treats NaN as greater than any number, so exclude it explicitly.
        is_above_floor = (value > self.floor) & ~F.isnan(value)
        decimal_value = F.when(is_above_floor, value.try_cast(_DECIMAL_TYPE))
        cast_failed = is_above_floor & decimal_value.isNull()
        status = (
            F.when(cast_failed, "Failed")
            .when(is_above_floor, "Succeeded.")
            .when(~is_above_floor, "Too Small")
        )
        error = F.when(
            cast_failed, F.concat(value, F.lit(f" does not fit {_DECIMAL_TYPE}"))
        )
        result_df = df.withColumns(
            {"status": status, "num_col1": decimal_value, "error_text": error}
        )
        self.table.append(result_df.select("num_col1").filter("num_col1 IS NOT NULL"))
        return result_df

    def insert_value(self, value: float | None) -> str | None:
        """Insert a single value and return its status."""
        value_df = self.table.spark.range(1, numPartitions=1).select(
            F.lit(value).cast("double").alias("value")
        )
        return self.insert(value_df, "value").first().status
