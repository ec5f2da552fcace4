-- What each report file must hold.
-- uses: report_station_demand, report_usage_patterns, report_bike_mix
WITH files AS (
    SELECT '01_station_demand.csv' AS file_name,
        'station_group,member_casual,station_key,station_name,trip_count,segment_trip_count,'
        || 'valid_duration_trip_count,avg_valid_duration_seconds,unknown_trip_share,demand_rank' AS header,
        list(trip_count ORDER BY member_casual, demand_rank) AS counts
    FROM report_station_demand
    UNION ALL
    SELECT '02_usage_patterns.csv',
        'day_of_week,day_name,start_hour,member_casual,trip_count,valid_duration_trip_count,avg_valid_duration_seconds',
        list(trip_count ORDER BY day_of_week * 24 + start_hour, member_casual)
    FROM report_usage_patterns
    UNION ALL
    SELECT '03_bike_mix.csv',
        'rideable_type,member_casual,trip_count,trip_share_within_segment,'
        || 'valid_duration_trip_count,avg_valid_duration_seconds',
        list(trip_count ORDER BY member_casual, rideable_type)
    FROM report_bike_mix
)
SELECT file_name, header, coalesce(len(counts), 0) AS record_count, coalesce(list_sum(counts), 0)::BIGINT AS trip_count,
    counts[1] AS first_trip_count, counts[-1] AS last_trip_count
FROM files
