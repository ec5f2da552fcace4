-- Trip measures for every subset of four dimensions.
-- uses: fct_trips
SELECT grouping(start_month, day_of_week, rideable_type, member_casual)::INTEGER AS rolled_up,
    start_month, day_of_week, rideable_type, member_casual,
    count() AS trip_count, count() FILTER (duration_is_valid) AS valid_duration_trip_count,
    sum(valid_duration_seconds) / valid_duration_trip_count AS avg_valid_duration_seconds,
    count(DISTINCT nullif(start_station_key, 'unknown')) AS start_station_count
FROM (SELECT *, start_date_key // 100 AS start_month, isodow(started_at) % 7 AS day_of_week FROM fct_trips)
GROUP BY CUBE (start_month, day_of_week, rideable_type, member_casual)
HAVING trip_count > 0
