-- uses: observations
SELECT *, date_trunc('hour', observation_time) AS hour_start
FROM observations WHERE city_id = 5128638 AND observation_time IS NOT NULL
