-- uses: observations
WITH hours AS (
    SELECT city_id, date_trunc('hour', utc_time) AS h, weather FROM observations
    WHERE city_id IS NOT NULL AND utc_time IS NOT NULL AND weather IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, h ORDER BY utc_time DESC, file_path DESC, line_no DESC) = 1
), marked AS (
    SELECT *, (lag(h) OVER w = h - INTERVAL 1 HOUR AND lag(weather) OVER w = weather) IS NOT TRUE AS begins
    FROM hours WINDOW w AS (PARTITION BY city_id ORDER BY h)
)
SELECT city_id, min(h) AS first_hour, max(h) AS last_hour, weather, count(*) AS hour_count
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY city_id ORDER BY h) AS spell FROM marked)
GROUP BY city_id, spell, weather
