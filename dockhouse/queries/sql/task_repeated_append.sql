SELECT tripduration, 2019 - birth_year AS age FROM trips, range(3)
WHERE starttime BETWEEN TIMESTAMP '2014-07-29' AND TIMESTAMP '2014-07-30' AND birth_year IS NOT NULL
