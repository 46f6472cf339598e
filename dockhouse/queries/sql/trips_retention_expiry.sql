SELECT unnest([29, 30]::BIGINT[]) AS days_after_delete, unnest([all_rows, live_rows]) AS stored_rows, live_rows
FROM (
    SELECT count(*) AS all_rows, count(*) FILTER ((starttime > TIMESTAMP '2014-07-26') IS NOT TRUE) AS live_rows
    FROM trips)
