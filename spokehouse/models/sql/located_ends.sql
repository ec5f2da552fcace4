-- Trip starts and ends with a usable position.
-- uses: fct_trips
SELECT *
FROM (
    SELECT ride_id, source_file, unnest(['start', 'end']) AS trip_end,
        unnest([start_station_key, end_station_key]) AS station_key,
        unnest([start_latitude, end_latitude]) AS latitude, unnest([start_longitude, end_longitude]) AS longitude
    FROM fct_trips
)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
