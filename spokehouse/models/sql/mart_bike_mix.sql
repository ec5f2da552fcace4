-- Trip measures by bike type and segment, with each type's share of its segment.
-- uses: fct_trips
SELECT format('{}|{}', rideable_type, member_casual) AS mart_key, rideable_type, member_casual, count() AS trip_count,
    count() / any_value(segment_trips) AS trip_share_within_segment,
    count(seconds) AS valid_duration_trip_count, sum(seconds) / count(seconds) AS avg_valid_duration_seconds
FROM (
    SELECT *, valid_duration_seconds AS seconds, count() OVER (PARTITION BY member_casual) AS segment_trips FROM fct_trips
)
GROUP BY rideable_type, member_casual
