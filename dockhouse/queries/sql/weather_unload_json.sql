-- uses: observations
SELECT city_id, observation_time, temp_avg, weather_desc, wind_dir, 5::BIGINT AS key_count
FROM observations
