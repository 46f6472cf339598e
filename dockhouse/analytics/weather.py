"""Parse weather JSON documents into typed observations and build reports from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.functions.clock import from_utc, hour_number, start_of_hour
from dockhouse.functions.documents import may_contain, value_at
from dockhouse.operators.ordered import latest_per_key, sort_with_salt
from dockhouse.sources.formats import JsonFormat
from dockhouse.storage import materialize

# The city covered by the trip data, and its time zone.
HOME_CITY_ID = 5128638
LOCAL_ZONE = "US/Eastern"

# Subtract this offset to convert Kelvin to degrees Celsius.
CELSIUS_OFFSET = 273.15

# Maps each observation column to its JSON path and data type.
OBSERVATION_FIELDS = {
    "city_id": ("$.city.id", "bigint"),
    "city_name": ("$.city.name", "string"),
    "country": ("$.city.country", "string"),
    "city_lat": ("$.city.coord.lat", "double"),
    "city_lon": ("$.city.coord.lon", "double"),
    "clouds": ("$.clouds.all", "bigint"),
    "temp_avg": ("$.main.temp", "double"),
    "temp_min": ("$.main.temp_min", "double"),
    "temp_max": ("$.main.temp_max", "double"),
    "weather_id": ("$.weather[0].id", "bigint"),
    "weather": ("$.weather[0].main", "string"),
    "weather_desc": ("$.weather[0].description", "string"),
    "weather_icon": ("$.weather[0].icon", "string"),
    "wind_dir": ("$.wind.deg", "double"),
    "wind_speed": ("$.wind.speed", "double"),
}
OBSERVATION_COLUMNS = ["observation_time", *OBSERVATION_FIELDS]

# Tiebreaker for observations with equal timestamps: keep the last one in file order.
FILE_ORDER = ["file_path", "line_no"]


def utc_time(document: str) -> str:
    """Return SQL for a document's UTC timestamp."""
    return value_at(document, "$.time", "timestamp_ntz")


def local_time(document: str) -> str:
    """Return SQL for a document's timestamp in the home city's time zone."""
    return from_utc(utc_time(document), LOCAL_ZONE)


def observation_fields(
    document: str, temperature_offset: float = CELSIUS_OFFSET
) -> list[str]:
    """Return select expressions that flatten a document and subtract the offset from its temperatures."""
    select_exprs = []
    for name, (path, data_type) in OBSERVATION_FIELDS.items():
        offset_sql = f" - {temperature_offset!r}D" if name.startswith("temp_") else ""
        select_exprs.append(
            f"{value_at(document, path, data_type)}{offset_sql} AS {name}"
        )
    return select_exprs


def flatten(
    documents: DataFrame, temperature_offset: float = CELSIUS_OFFSET
) -> DataFrame:
    """Add ``utc_time`` and the observation columns. JSON paths not selected downstream are pruned."""
    with_utc_time = documents.selectExpr("*", f"{utc_time('document')} AS utc_time")
    return with_utc_time.selectExpr(
        "*",
        f"{from_utc('utc_time', LOCAL_ZONE)} AS observation_time",
        *observation_fields("document", temperature_offset),
    )


def observations(
    lines: DataFrame,
    city: int | str | None = None,
    temperature_offset: float = CELSIUS_OFFSET,
) -> DataFrame:
    """Parse raw JSON lines into observations, optionally filtered by city id or exact city name."""
    if city is None:
        return flatten(JsonFormat().documents(lines), temperature_offset)
    candidates = observations(
        lines.filter(may_contain("line", city)), None, temperature_offset
    )
    return candidates.filter(
        F.col("city_name" if isinstance(city, str) else "city_id").eqNullSafe(city)
    )


def sort_by_temperature_desc(weather_df: DataFrame) -> DataFrame:
    """Return the main columns of each observation, sorted by descending temperature."""
    report = weather_df.select(
        "observation_time",
        "city_name",
        "country",
        "temp_avg",
        "temp_min",
        "temp_max",
        "weather",
        "weather_desc",
        "wind_dir",
        "wind_speed",
    )
    # A sort scans its input twice, first to sample it, so materialize to parse the documents only once.
    return sort_with_salt(materialize(report), F.desc("temp_avg"))


def count_weather_types(weather_df: DataFrame) -> DataFrame:
    """Count observations per weather type, most frequent first."""
    counts = weather_df.groupBy("weather").agg(F.count("*").alias("weather_count"))
    return counts.orderBy(F.desc("weather_count"))


def explode_conditions(weather_df: DataFrame) -> DataFrame:
    """Return one row per ``weather`` array element, or one with null conditions if the array is empty or missing."""
    conditions_expr = "try_variant_get(document, '$.weather', 'array<variant>')"
    elements = weather_df.selectExpr(
        "city_id",
        "observation_time",
        f"posexplode_outer({conditions_expr}) AS (position, element)",
    )
    return elements.selectExpr(
        "city_id",
        "observation_time",
        "CAST(position AS BIGINT) AS element_index",
        f"{value_at('element', '$.id', 'bigint')} AS weather_id",
        f"{value_at('element', '$.main', 'string')} AS weather",
        f"{value_at('element', '$.description', 'string')} AS weather_desc",
    )


def latest_per_hour(weather_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``hour_no`` and the given columns of the latest observation in each local hour."""
    order_cols = ["observation_time", *FILE_ORDER]
    with_hour = weather_df.selectExpr(
        f"{hour_number('observation_time')} AS hour_no", *order_cols, *columns
    )
    latest = latest_per_key(with_hour, ["hour_no"], order_cols)
    return latest.filter("observation_time IS NOT NULL").select("hour_no", *columns)


def longest_weather_streaks(weather_df: DataFrame) -> DataFrame:
    """Return each city's maximal runs of consecutive UTC hours with the same weather type."""
    order_cols = ["utc_time", *FILE_ORDER]
    valid_weather = weather_df.filter("weather IS NOT NULL AND city_id IS NOT NULL")
    with_hour = valid_weather.selectExpr(
        "city_id", f"{hour_number('utc_time')} AS hour_no", "weather", *order_cols
    )
    hourly_weather = latest_per_key(
        with_hour, ["city_id", "hour_no"], order_cols
    ).filter("utc_time IS NOT NULL")
    # Each window partition has at most one row per hour, regardless of the city's observation volume.
    row_number = F.row_number().over(
        Window.partitionBy("city_id", "weather").orderBy("hour_no")
    )
    # Gaps and islands: the hour minus the row number is constant within a streak, so it identifies the streak.
    with_streak_id = hourly_weather.withColumn("spell", F.col("hour_no") - row_number)
    streaks = with_streak_id.groupBy("city_id", "weather", "spell").agg(
        F.expr(start_of_hour("min(hour_no)")).alias("first_hour"),
        F.expr(start_of_hour("max(hour_no)")).alias("last_hour"),
        F.count("*").alias("hour_count"),
    )
    return streaks.select("city_id", "first_hour", "last_hour", "weather", "hour_count")
