SELECT check_name, failed_count, row_count
FROM (
    SELECT count(*) AS row_count,
        count(*) FILTER (starttime IS NULL OR stoptime IS NULL) AS missing_time,
        count(*) FILTER (start_station_id IS NULL OR end_station_id IS NULL) AS missing_station,
        count(*) FILTER (tripduration <= 0) AS duration_not_positive,
        count(*) FILTER (stoptime < starttime) AS stop_before_start,
        count(*) FILTER (birth_year <= 1930) AS early_birth_year,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)) AS repeated_row
    FROM trips)
UNPIVOT (failed_count FOR check_name IN (
    missing_time, missing_station, duration_not_positive, stop_before_start, early_birth_year, repeated_row))
