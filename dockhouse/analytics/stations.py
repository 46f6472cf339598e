"""Station, route and bike movement analytics derived from trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockhouse.functions.clock import hour_number, start_of_hour
from dockhouse.operators.graph import connected_components, page_rank
from dockhouse.operators.ordered import with_lag
from dockhouse.operators.sketches import frequent_values

HAS_ROUTE = "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"

_STATION_ATTRIBUTES = ["station_name", "latitude", "longitude"]

# HyperLogLog sketches with 2**14 registers estimate distinct counts with a standard error of 0.8 percent.
_SKETCH_BITS = 14


def to_station_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into departure and arrival events, dropping those with a null station or time."""
    event_structs = [
        f"""({endpoint}_station_id AS station_id, {time_col} AS seen_at,
            {endpoint}_station_name AS station_name, {endpoint}_station_latitude AS latitude,
            {endpoint}_station_longitude AS longitude)"""
        for endpoint, time_col in [("start", "starttime"), ("end", "stoptime")]
    ]
    events = trips.selectExpr(f"inline(array({', '.join(event_structs)}))")
    return events.filter("station_id IS NOT NULL AND seen_at IS NOT NULL")


def build_station_directory(
    trips: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return each station's latest name and coordinates, and when it was first and last seen.

    ``known`` is an existing directory to merge with. Late-arriving trips never overwrite newer attributes.
    """
    entries = (
        to_station_events(trips)
        .groupBy("station_id", *_STATION_ATTRIBUTES)
        .agg(F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    )
    if known is not None:
        entries = entries.unionByName(known)
    stations = entries.groupBy("station_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max(F.struct("last_seen", *_STATION_ATTRIBUTES)).alias("latest"),
    )
    attribute_cols = [f"latest.{name}" for name in _STATION_ATTRIBUTES]
    return stations.select(
        "station_id", *attribute_cols, "first_seen", "latest.last_seen"
    )


def hourly_flow(trips: DataFrame) -> DataFrame:
    """Return departures, arrivals and the cumulative net inflow of bikes per station and hour."""
    events = trips.selectExpr("""inline(array(
        (start_station_id AS station_id, starttime AS time, false AS is_arrival),
        (end_station_id AS station_id, stoptime AS time, true AS is_arrival)))""")
    valid_events = events.filter("station_id IS NOT NULL AND time IS NOT NULL")
    hourly_counts = valid_events.groupBy(
        "station_id", F.expr(hour_number("time")).alias("hour_no")
    ).agg(
        F.expr("count_if(NOT is_arrival) AS departures"),
        F.expr("count_if(is_arrival) AS arrivals"),
    )
    # Each window partition has at most one row per hour, regardless of the station's trip volume.
    running_window = Window.partitionBy("station_id").orderBy("hour_no")
    return hourly_counts.select(
        "station_id",
        F.expr(start_of_hour("hour_no")).alias("hour_start"),
        "departures",
        "arrivals",
        F.expr("sum(arrivals - departures)").over(running_window).alias("running_net"),
    )


def count_relocations(trips: DataFrame) -> DataFrame:
    """Count relocations and distinct bikes per station pair.

    A relocation occurs when a bike starts a trip at a different station from where its previous trip ended.
    """
    order_cols = ["starttime", "start_station_id", "end_station_id"]
    valid_trips = trips.filter("bikeid IS NOT NULL AND starttime IS NOT NULL").select(
        "bikeid", *order_cols
    )
    lagged = with_lag(
        valid_trips,
        "end_station_id",
        "from_station_id",
        keys=["bikeid"],
        order=[F.asc_nulls_last(name) for name in order_cols],
        span=F.to_date("starttime"),
        distinct=True,
    )
    transitions = lagged.withColumnRenamed("start_station_id", "to_station_id")
    # Without the rebalance, the tasks that sort the trips would also hold every step of the distinct aggregation.
    return (
        transitions.filter("from_station_id <> to_station_id")
        .hint("rebalance")
        .groupBy("from_station_id", "to_station_id")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("bikeid").alias("bike_count"),
        )
    )


def estimate_distinct_bikes(trips: DataFrame) -> DataFrame:
    """Count departures and estimate distinct bikes per station and month; a null month marks the station total."""
    valid_trips = trips.filter(
        "start_station_id IS NOT NULL AND starttime IS NOT NULL AND bikeid IS NOT NULL"
    )
    monthly_stats = valid_trips.groupBy(
        "start_station_id", F.trunc("starttime", "month").alias("month_start")
    ).agg(
        F.count("*").alias("trips"),
        F.hll_sketch_agg("bikeid", _SKETCH_BITS).alias("bikes"),
    )
    grouping_sets = [["start_station_id", "month_start"], ["start_station_id"]]
    return monthly_stats.groupingSets(
        grouping_sets, "start_station_id", "month_start"
    ).agg(
        F.sum("trips").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("bike_estimate"),
    )


def frequent_routes(trips: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of trips, with estimated counts."""
    routes = trips.filter(HAS_ROUTE).select(
        F.concat_ws(">", "start_station_id", "end_station_id")
    )
    return frequent_values(routes, min_share).selectExpr(
        "CAST(split_part(value, '>', 1) AS BIGINT) AS start_station_id",
        "CAST(split_part(value, '>', 2) AS BIGINT) AS end_station_id",
        "estimate AS trip_estimate",
    )


def rank_stations_by_flow(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each station's steady-state share of bikes using PageRank weighted by trip counts."""
    routes = _as_edges(trips.filter(HAS_ROUTE)).groupBy("source", "target")
    scores = page_rank(routes.agg(F.count("*").alias("weight")), iterations)
    return scores.toDF("station_id", "flow_score")


def find_station_networks(trips: DataFrame) -> DataFrame:
    """Return each station's connected component, identified by its smallest station id, and the component size."""
    return connected_components(_as_edges(trips)).toDF(
        "station_id", "network_id", "station_count"
    )


def _as_edges(trips: DataFrame) -> DataFrame:
    return trips.selectExpr("start_station_id AS source", "end_station_id AS target")
