-- uses: paired
SELECT unnest(['loaded', 'restored']) AS phase, count(*) AS view_rows, count(city_id) AS matched_rows
FROM paired
UNION ALL
SELECT 'deleted', count(*), count(city_id) FROM paired WHERE (starttime > TIMESTAMP '2014-07-26') IS NOT TRUE
