-- Each trip with the version of its start station that held when it began.
-- uses: fct_trips, station_matches, station_history
SELECT ride_id, source_file, started_at, start_station_key, gbfs_station_id, valid_from, station_name, capacity
FROM (SELECT *, row_number() OVER () AS trip FROM fct_trips)
LEFT JOIN station_matches ON start_station_key = 'historical:' || historical_station_id
LEFT JOIN station_history
    ON station_id = gbfs_station_id AND valid_from <= started_at AND started_at < coalesce(valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY trip ORDER BY system_id) = 1
