-- uses: good_trips_of_feed_lines
SELECT staged_at::DATE AS staged_date, count(*) AS trip_count, count(*) FILTER (delay > 86400) AS late_count,
    max(delay) AS max_delay_seconds
FROM (
    SELECT staged_at, floor((epoch_us(staged_at) - epoch_us(stoptime)) / 1e6)::BIGINT AS delay
    FROM good_trips_of_feed_lines WHERE stoptime IS NOT NULL)
GROUP BY ALL
