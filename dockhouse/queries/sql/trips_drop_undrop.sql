SELECT unnest(['before_drop', 'after_undrop']) AS phase, true AS readable, count(*) AS row_count,
    sum(tripduration)::BIGINT AS duration_sum
FROM trips
UNION ALL SELECT 'after_drop', false, NULL, NULL
