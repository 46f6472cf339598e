-- uses: home_weather
SELECT * EXCLUDE (file_path, line_no, doc, utc_time, kelvin, hour_start)
FROM trips LEFT JOIN home_weather ON date_trunc('hour', starttime) = hour_start
