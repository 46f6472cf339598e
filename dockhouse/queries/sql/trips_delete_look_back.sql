SELECT count(*) AS before_delete,
    count(*) - count(*) FILTER (starttime > TIMESTAMP '2014-07-26') AS after_delete
FROM trips
