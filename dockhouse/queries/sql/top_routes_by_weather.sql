-- uses: paired
SELECT weather,
    row_number() OVER (PARTITION BY weather ORDER BY count(*) DESC, start_station_id, end_station_id) AS route_rank,
    start_station_id, end_station_id, count(*) AS total
FROM paired WHERE weather IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY weather, start_station_id, end_station_id
QUALIFY route_rank <= 10
