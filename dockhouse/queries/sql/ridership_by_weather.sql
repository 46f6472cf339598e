-- uses: home_weather
SELECT weather, count(DISTINCT hour_start) AS hour_count, count(starttime) AS trip_count,
    trip_count / hour_count AS trips_per_hour, avg(tripduration) / 60 AS avg_trip_duration_mins
FROM (
    SELECT * FROM home_weather
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY observation_time DESC, file_path DESC, line_no DESC) = 1)
LEFT JOIN trips ON date_trunc('hour', starttime) = hour_start
GROUP BY weather
