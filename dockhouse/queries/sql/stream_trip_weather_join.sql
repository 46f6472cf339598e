-- uses: good_trips_of_feed_lines, home_weather
SELECT t.file_path, bikeid, starttime, tripduration, observation_time, weather_desc, temp_avg
FROM good_trips_of_feed_lines t LEFT JOIN home_weather ON date_trunc('hour', starttime) = hour_start
