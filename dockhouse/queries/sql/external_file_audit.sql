-- uses: order_lines
SELECT file_path, l_orderdate,
    l_orderdate IS NOT NULL AND l_region IS NOT NULL AND l_division IS NOT NULL AS path_ok,
    count(*) AS record_count, count(*) FILTER (field_count <> 16) AS ragged_count,
    count(*) FILTER (l_orderdate1 <> l_orderdate) AS misfiled_count
FROM order_lines GROUP BY ALL
