-- uses: observations
SELECT observation_time, city_name, country,
    kelvin[1] - 214.84 AS temp_avg, kelvin[2] - 214.84 AS temp_min, kelvin[3] - 214.84 AS temp_max,
    weather, weather_desc, wind_dir, wind_speed
FROM observations WHERE city_name = 'Rochester'
