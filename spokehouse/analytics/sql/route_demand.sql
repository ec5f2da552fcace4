-- Trip measures by route and segment, with the share of the origin and the opposite flow.
-- uses: fct_trips
WITH routes AS (
    SELECT start_station_key, end_station_key, member_casual, count() AS trip_count,
        count() FILTER (duration_is_valid) AS valid_duration_trip_count,
        sum(valid_duration_seconds) / count(valid_duration_seconds) AS avg_valid_duration_seconds
    FROM fct_trips
    GROUP BY ALL
)
SELECT there.*,
    there.trip_count / sum(there.trip_count) OVER (PARTITION BY there.start_station_key, there.member_casual)
        AS share_of_origin,
    coalesce(back.trip_count, 0) AS reverse_trip_count
FROM routes AS there
LEFT JOIN routes AS back
    ON back.start_station_key = there.end_station_key AND back.end_station_key = there.start_station_key
    AND back.member_casual IS NOT DISTINCT FROM there.member_casual
