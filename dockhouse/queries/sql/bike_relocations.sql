SELECT from_station_id, start_station_id AS to_station_id, count(*) AS move_count,
    count(DISTINCT bikeid) AS bike_count
FROM (
    SELECT *, lag(end_station_id) OVER (
        PARTITION BY bikeid ORDER BY starttime, start_station_id NULLS LAST, end_station_id NULLS LAST
    ) AS from_station_id
    FROM (SELECT DISTINCT bikeid, starttime, start_station_id, end_station_id FROM trips)
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL)
WHERE from_station_id <> start_station_id GROUP BY ALL
