-- uses: paired
SELECT tripduration, weather_desc FROM paired
WHERE weather_desc IN ('sky is clear', 'light snow', 'heavy snow')
