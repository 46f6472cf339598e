-- uses: good_trips_of_feed_lines
WITH every_trip AS (
    SELECT * FROM trips UNION ALL BY NAME SELECT * FROM good_trips_of_feed_lines
), sightings (station_id, station_name, latitude, longitude, seen_at) AS (
    SELECT start_station_id, start_station_name, start_station_latitude, start_station_longitude, starttime
    FROM every_trip
    UNION ALL
    SELECT end_station_id, end_station_name, end_station_latitude, end_station_longitude, stoptime
    FROM every_trip
)
SELECT * EXCLUDE (seen_at), min(seen_at) OVER (PARTITION BY station_id) AS first_seen, seen_at AS last_seen
FROM sightings WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id
    ORDER BY seen_at DESC, station_name DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST) = 1
