SELECT * FROM trips WHERE starttime BETWEEN TIMESTAMP '2014-07-29' AND TIMESTAMP '2014-07-30'
