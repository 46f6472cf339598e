-- uses: good_trips_of_trip_lines, home_weather
SELECT avg(tripduration) / 60 AS avg_trip_duration_mins, 2019 - birth_year AS age, count(*) AS total
FROM good_trips_of_trip_lines LEFT JOIN home_weather ON date_trunc('hour', starttime) = hour_start
GROUP BY birth_year HAVING birth_year > 1930
