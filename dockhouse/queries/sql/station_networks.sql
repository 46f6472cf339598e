WITH RECURSIVE links AS (
    SELECT start_station_id AS a, end_station_id AS b FROM trips
    UNION SELECT end_station_id, start_station_id FROM trips
), reach AS (
    SELECT DISTINCT a AS station_id, a AS reached FROM links WHERE a IS NOT NULL
    UNION SELECT station_id, b FROM reach JOIN links ON reached = a WHERE b IS NOT NULL
)
SELECT station_id, min(reached) AS network_id, count(*) AS station_count FROM reach GROUP BY station_id
