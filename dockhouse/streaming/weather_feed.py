"""Streaming jobs that maintain tables from weather JSON lines, alone or joined with trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockhouse.analytics.weather import HOME_CITY_ID
from dockhouse.functions.clock import hour_start
from dockhouse.streaming.intake import LINE_KEY, BatchValidator
from dockhouse.streaming.job import StreamJob
from dockhouse.streaming.sinks import UpsertTable, DeduplicatedTable, prepare_for_batch
from dockhouse.tables.database import Database
from dockhouse.tables.table import partition_by_day

_TRIP_COLUMNS = ["file_path", "bikeid", "starttime", "tripduration"]
_WEATHER_COLUMNS = ["observation_time", "weather_desc", "temp_avg"]
_TRIP_SCHEMA = (
    "file_path string, bikeid bigint, starttime timestamp_ntz, tripduration bigint"
)
_WEATHER_SCHEMA = "observation_time timestamp_ntz, weather_desc string, temp_avg double"
_ARRIVAL_SCHEMA = "line_no bigint, hour_start timestamp_ntz, batch_no bigint"


class LatestCityWeather(StreamJob):
    """Maintains the latest observation and the observation count for each city.

    A late-arriving observation is counted but never overwrites a newer one. Redelivered lines are counted again.
    """

    def __init__(self, database: Database, name: str = "latest_city_weather"):
        super().__init__(database, name)
        self.intake = BatchValidator(database, f"{name}_rejects")
        self.cities = UpsertTable(
            database,
            name,
            """city_id bigint, utc_time timestamp_ntz, file_path string, line_no bigint,
               city_name string, weather_desc string, temp_avg double, observation_count bigint""",
            """SELECT city_id, latest.*, observation_count FROM (
                   SELECT city_id, sum(observation_count) AS observation_count,
                       max((utc_time, file_path, line_no, city_name, weather_desc, temp_avg)) AS latest
                   FROM {rows} GROUP BY city_id)""",
        )

    def process(self, batch_df: DataFrame, batch: int) -> None:
        columns = ["city_id", "utc_time", "city_name", "weather_desc", "temp_avg"]
        with self.intake.observations(batch_df, batch, *columns) as observations_df:
            valid_df = observations_df.dropna(subset=["city_id", "utc_time"])
            self.cities.upsert(
                valid_df.withColumn("observation_count", F.lit(1)), batch
            )


class TripWeatherJoin(StreamJob):
    """Incrementally left joins the trip stream to one city's weather stream by hour.

    Both sides are partitioned by day. Each batch appends only new join results: new trips with all
    weather so far, and earlier trips with new weather. An unmatched trip is stored with null weather columns.
    The view ``name`` hides that row once its hour has an observation, as of the last batch that wrote join results.
    """

    def __init__(
        self,
        database: Database,
        name: str = "trip_weather",
        city_id: int = HOME_CITY_ID,
    ):
        super().__init__(database, name)
        self.city_id = city_id
        self.trip_intake = BatchValidator(database, f"{name}_trip_rejects")
        self.weather_intake = BatchValidator(database, f"{name}_weather_rejects")
        self.trips = DeduplicatedTable(
            database,
            f"{name}_trips",
            f"{_TRIP_SCHEMA}, {_ARRIVAL_SCHEMA}",
            LINE_KEY,
            partition_by_day("hour_start"),
        )
        self.observations = DeduplicatedTable(
            database,
            f"{name}_observations",
            f"{_WEATHER_SCHEMA}, file_path string, {_ARRIVAL_SCHEMA}",
            LINE_KEY,
            partition_by_day("hour_start"),
        )
        self.pairs = database.create_table(
            f"{name}_pairs",
            f"{_TRIP_SCHEMA}, {_WEATHER_SCHEMA}, hour_start timestamp_ntz, batch_no bigint",
        )
        pairs_table_name = self.pairs.qualified
        database.create_view(
            name,
            f"""SELECT pair.* EXCEPT (hour_start, batch_no) FROM {pairs_table_name} AS pair
                ANTI JOIN (
                    SELECT DISTINCT hour_start FROM {self.observations.table.qualified}
                    WHERE batch_no <= (SELECT max(batch_no) FROM {pairs_table_name})
                ) AS observed ON pair.hour_start = observed.hour_start AND pair.observation_time IS NULL""",
        )

    @staticmethod
    def combined(trip_lines_df: DataFrame, weather_lines_df: DataFrame) -> DataFrame:
        """Union the trip and weather lines into this job's input stream, tagged with ``is_trip``."""
        line_columns = [*LINE_KEY, "line", "staged_at"]
        trips_df = trip_lines_df.select(*line_columns, F.lit(True).alias("is_trip"))
        return trips_df.union(weather_lines_df.select(*line_columns, F.lit(False)))

    def process(self, batch_df: DataFrame, batch: int) -> None:
        if not prepare_for_batch(self.pairs, batch):
            return
        with self.trip_intake.trips(
            batch_df.filter("is_trip"), batch, *_TRIP_COLUMNS[1:]
        ) as trips_df:
            new_trips_df = self.trips.add_new(
                _add_hour_and_batch(trips_df, "starttime", batch), batch
            )
        weather_lines_df = batch_df.filter("NOT is_trip")
        with self.weather_intake.observations(
            weather_lines_df, batch, "city_id", *_WEATHER_COLUMNS
        ) as observations_df:
            city_weather_df = _add_hour_and_batch(
                observations_df.filter(F.col("city_id") == self.city_id),
                "observation_time",
                batch,
            )
            new_weather_df = self.observations.add_new(city_weather_df, batch).select(
                "hour_start", *_WEATHER_COLUMNS
            )

        all_weather_df = self.observations.table.read_around(
            new_trips_df.select("hour_start")
        )
        stored_trips_df = self.trips.table.read_around(
            new_weather_df.select("hour_start")
        )
        joined_df = new_trips_df.join(
            all_weather_df.select("hour_start", *_WEATHER_COLUMNS), "hour_start", "left"
        )
        late_matches_df = stored_trips_df.filter(F.col("batch_no") < batch).join(
            new_weather_df, "hour_start"
        )
        self.pairs.append(
            joined_df.unionByName(late_matches_df).select(
                *_TRIP_COLUMNS, *_WEATHER_COLUMNS, "hour_start", F.lit(batch)
            ),
            batch,
        )


def _add_hour_and_batch(df: DataFrame, timestamp_column: str, batch: int) -> DataFrame:
    return df.withColumns(
        {"hour_start": F.expr(hour_start(timestamp_column)), "batch_no": F.lit(batch)}
    )
