SELECT *, (sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour_start))::BIGINT AS running_net
FROM (
    SELECT station_id, date_trunc('hour', moment) AS hour_start,
        count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
    FROM (
        SELECT start_station_id AS station_id, starttime AS moment, true AS leaves FROM trips
        UNION ALL SELECT end_station_id, stoptime, false FROM trips)
    WHERE station_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL)
