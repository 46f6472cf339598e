-- uses: home_weather
SELECT bikeid, starttime, tripduration, observation_time, weather_desc, temp_avg
FROM trips ASOF LEFT JOIN (
    SELECT * FROM home_weather
    QUALIFY row_number() OVER (PARTITION BY observation_time ORDER BY file_path DESC, line_no DESC) = 1) w
ON starttime >= observation_time
