"""A date-partitioned table that is updated by overwriting whole partitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockhouse.functions.quoting import identifier, literal
from dockhouse.storage import Folder
from dockhouse.tables.database import Database, columns_to_ddl


class DailyTable:
    """A catalog table with one partition per date in ``day_column``.

    A partition is overwritten by writing to a new folder and updating the partition location. Unlike
    ``INSERT OVERWRITE``, this never exposes a missing or partially written partition.
    """

    def __init__(
        self, database: Database, name: str, columns: str | StructType, day_column: str
    ):
        self.database = database
        self.name = name
        self.day_column = day_column
        if not database.exists(name):
            location = database.table_folder(name)
            database.spark.sql(
                f"""
                CREATE TABLE {database.qualified(name)} ({columns_to_ddl(columns)}) USING parquet
                PARTITIONED BY ({identifier(day_column)}) LOCATION {literal(location.path)}"""
            )
            self._point_at(
                [
                    location / f"batch-{batch_id}"
                    for batch_id in location.numbers("batch")
                ]
            )

    def read(self) -> DataFrame:
        return self.database.read(self.name)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, leaving all others unchanged."""
        validated_day = F.coalesce(
            self.day_column, F.raise_error(f"{self.day_column} must not be null")
        )
        df = df.withColumn(self.day_column, validated_day).to(self.read().schema)
        staging_dir = self.database.work.fresh(self.name)
        # Rebalance to write each small partition as one file and split skewed ones across tasks.
        df.hint("rebalance", self.day_column).write.partitionBy(
            self.day_column
        ).parquet(staging_dir.path)
        location = Folder(
            self.database.spark, self.database.details(self.name)["location"]
        )
        self._point_at([staging_dir.move_to(location.next("batch"))])

    def _point_at(self, batches: list[Folder]) -> None:
        """Set each partition's location to the last of ``batches`` that contains it, adding it if needed."""
        spark = self.database.spark
        table_name = self.database.qualified(self.name)
        partition_paths = {
            name: f"{batch.path}/{name}"
            for batch in batches
            for name in batch.names()
            if name.startswith(f"{self.day_column}=")
        }
        existing_partitions = {
            row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()
        }
        add_clauses = []
        for name, path in partition_paths.items():
            partition_spec = f"PARTITION ({identifier(self.day_column)} = {literal(name.split('=')[-1])})"
            if name in existing_partitions:
                spark.sql(
                    f"ALTER TABLE {table_name} {partition_spec} SET LOCATION {literal(path)}"
                )
            else:
                add_clauses.append(f"{partition_spec} LOCATION {literal(path)}")
        if add_clauses:
            spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(add_clauses)}")
