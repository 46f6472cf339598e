-- uses: good_trips_of_feed_lines
SELECT start_station_id, date_trunc('hour', starttime) AS hour_start, count(*) AS departures,
    sum(tripduration)::BIGINT AS duration_sum
FROM good_trips_of_feed_lines WHERE start_station_id IS NOT NULL AND starttime IS NOT NULL GROUP BY ALL
