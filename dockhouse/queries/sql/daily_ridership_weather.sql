-- uses: home_weather
SELECT trip_date, trip_count,
    (sum(trip_count) OVER (ORDER BY trip_date RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS week_trips,
    (sum(trip_count) OVER (ORDER BY trip_date))::BIGINT AS running_trips, temp_low, temp_high
FROM (SELECT starttime::DATE AS trip_date, count(*) AS trip_count FROM trips WHERE starttime IS NOT NULL GROUP BY ALL)
LEFT JOIN (
    SELECT observation_time::DATE AS trip_date, min(temp_avg) AS temp_low, max(temp_avg) AS temp_high
    FROM home_weather GROUP BY ALL) USING (trip_date)
