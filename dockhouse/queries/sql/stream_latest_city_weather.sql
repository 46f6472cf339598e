-- uses: observations
SELECT city_id, utc_time, city_name, weather_desc, temp_avg,
    count(*) OVER (PARTITION BY city_id) AS observation_count
FROM observations WHERE city_id IS NOT NULL AND utc_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY utc_time DESC, file_path DESC, line_no DESC) = 1
