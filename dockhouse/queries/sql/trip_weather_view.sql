-- uses: paired
SELECT * FROM paired
