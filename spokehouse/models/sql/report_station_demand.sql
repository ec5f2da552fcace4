-- Each segment's ten busiest start stations, then its trips from no station.
-- uses: mart_station_demand, dim_station
WITH ranked AS (
    SELECT *, station_key = 'unknown' AS is_unknown,
        sum(trip_count) OVER (PARTITION BY member_casual)::BIGINT AS segment_trip_count,
        rank() OVER (PARTITION BY member_casual ORDER BY station_key = 'unknown', -trip_count, station_key) AS place
    FROM mart_station_demand
    WHERE member_casual NOTNULL
)
SELECT if(is_unknown, 'unknown_station', 'named_station') AS station_group, member_casual, station_key,
    (SELECT min(historical_station_name) FROM dim_station WHERE station_key = ranked.station_key) AS station_name,
    trip_count, segment_trip_count, valid_duration_trip_count, avg_valid_duration_seconds,
    if(is_unknown, trip_count / segment_trip_count, NULL) AS unknown_trip_share, if(is_unknown, NULL, place) AS demand_rank
FROM ranked
WHERE is_unknown OR place <= 10
ORDER BY member_casual, place
