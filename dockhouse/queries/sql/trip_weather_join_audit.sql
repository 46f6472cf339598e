-- uses: home_weather
SELECT *, trip_count * greatest(observation_count, 1) AS view_rows
FROM (
    SELECT *, (SELECT count(*) FROM home_weather w WHERE w.hour_start = t.hour_start) AS observation_count
    FROM (SELECT date_trunc('hour', starttime) AS hour_start, count(*) AS trip_count FROM trips GROUP BY ALL) t)
