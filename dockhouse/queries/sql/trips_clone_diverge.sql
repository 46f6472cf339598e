SELECT 'source' AS table_role, count(*) AS row_count, sum(tripduration)::BIGINT AS duration_sum,
    max(starttime) AS last_start
FROM trips WHERE (starttime > TIMESTAMP '2014-07-26') IS NOT TRUE
UNION ALL
SELECT 'clone', count(*), sum(tripduration)::BIGINT, max(starttime)
FROM trips WHERE (tripduration > 1200) IS NOT TRUE
