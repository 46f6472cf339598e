-- uses: report_day
SELECT * FROM report_day WHERE l_region = 4 AND l_division = 7
