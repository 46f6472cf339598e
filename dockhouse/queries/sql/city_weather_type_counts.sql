-- uses: observations
SELECT weather, count(*) AS weather_count FROM observations WHERE city_name = 'Rochester' GROUP BY ALL
