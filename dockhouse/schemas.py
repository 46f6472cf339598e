"""Table schemas for the bike-share warehouse."""

# One row per trip. Durations are in seconds and timestamps are US/Eastern wall-clock times.
TRIP_TYPES = {
    "tripduration": "bigint",
    "starttime": "timestamp_ntz",
    "stoptime": "timestamp_ntz",
    "start_station_id": "bigint",
    "start_station_name": "string",
    "start_station_latitude": "double",
    "start_station_longitude": "double",
    "end_station_id": "bigint",
    "end_station_name": "string",
    "end_station_latitude": "double",
    "end_station_longitude": "double",
    "bikeid": "bigint",
    "name": "string",
    "usertype": "string",
    "birth_year": "bigint",
    "gender": "bigint",
}
TRIP_COLUMNS = list(TRIP_TYPES)
TRIP_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in TRIP_TYPES.items())

# A trip with its lineage columns: source file and load ID.
TRIP_WITH_LINEAGE_SCHEMA = f"{TRIP_SCHEMA}, file_path string, load_id bigint"

# A full weather document, its local time, its source text if the variant might be lossy, and its load ID.
WEATHER_SCHEMA = "v variant, t timestamp_ntz, source_text string, load_id bigint"

# A quarantined record. ``reject_column`` is the first column that failed type conversion.
REJECT_SCHEMA = (
    "file_path string, record_text string, reject_reason string, reject_column string"
)

# Audit tables stored alongside a load's target: quarantined records, and load history with one row per
# attempt per staged file. ``status`` is 'loaded', 'failed' or 'replayed'.
LOAD_AUDIT_SCHEMAS = {
    "rejects": f"{REJECT_SCHEMA}, load_id bigint",
    "loads": (
        "file_path string, load_id bigint, loaded_by string, status string, "
        "record_count bigint, rejected_count bigint, row_count bigint, stage string"
    ),
}

DURATION_BY_AGE_SCHEMA = "tripduration bigint, age bigint"

# A commit log entry for versioned tables.
STATEMENT_SCHEMA = (
    "version bigint, statement_id string, committed_at timestamp_ntz, table_name string, "
    "operation string, retention_days bigint"
)
