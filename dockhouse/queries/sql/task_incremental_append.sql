-- uses: good_trips_of_feed_lines
SELECT tripduration, 2019 - birth_year AS age FROM good_trips_of_feed_lines WHERE birth_year IS NOT NULL
