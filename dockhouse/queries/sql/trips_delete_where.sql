SELECT * FROM trips WHERE (starttime > TIMESTAMP '2014-07-26') IS NOT TRUE
