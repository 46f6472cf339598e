-- uses: paired
SELECT avg(tripduration) / 60 AS avg_trip_duration_mins, 2019 - birth_year AS age, count(*) AS total
FROM paired GROUP BY birth_year HAVING birth_year > 1930
