SELECT * REPLACE (
    nullif(start_station_name, '') AS start_station_name, nullif(end_station_name, '') AS end_station_name,
    nullif(name, '') AS name, nullif(usertype, '') AS usertype)
FROM trips
