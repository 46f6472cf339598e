-- uses: good_trips_of_feed_lines
WITH marked AS (
    SELECT *, (starttime <= INTERVAL 30 MINUTE
        + lag(starttime) OVER (PARTITION BY bikeid ORDER BY starttime)) IS NOT TRUE AS begins
    FROM (SELECT DISTINCT bikeid, starttime FROM good_trips_of_feed_lines)
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
)
SELECT bikeid, min(starttime) AS first_start, max(starttime) AS last_start, count(*) AS trip_count
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY bikeid ORDER BY starttime) AS session_no FROM marked)
GROUP BY bikeid, session_no
