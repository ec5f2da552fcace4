-- Trip measures by start station and segment.
-- uses: fct_trips
SELECT station_key || '|' || member_casual AS mart_key, station_key, member_casual, count() AS trip_count,
    count(seconds) AS valid_duration_trip_count, sum(seconds) / count(seconds) AS avg_valid_duration_seconds
FROM (SELECT start_station_key AS station_key, member_casual, valid_duration_seconds AS seconds FROM fct_trips)
GROUP BY station_key, member_casual
