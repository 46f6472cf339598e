-- uses: observations
SELECT * EXCLUDE (file_path, line_no, doc, utc_time, kelvin) FROM observations
