-- uses: good_trips_of_feed_lines
WITH winners AS (
    SELECT * EXCLUDE (file_path, line_no, staged_at) FROM good_trips_of_feed_lines
    WHERE bikeid IS NOT NULL AND starttime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bikeid, starttime ORDER BY staged_at DESC, file_path DESC, line_no DESC) = 1
)
SELECT winners.*, 'updated' AS merge_action FROM trips JOIN winners USING (bikeid, starttime)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN trips USING (bikeid, starttime)
UNION ALL SELECT *, 'kept' FROM trips ANTI JOIN winners USING (bikeid, starttime)
