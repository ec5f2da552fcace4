-- The busiest weekday and hour of each station and segment, and of each segment overall.
-- uses: fct_trips
WITH cells AS (
    SELECT coalesce(start_station_key, 'all') AS station_key, member_casual, isodow(started_at) % 7 AS day_of_week,
        hour(started_at) AS start_hour, count() AS trip_count, count() FILTER (duration_is_valid) AS valid_duration_trip_count,
        sum(valid_duration_seconds) / valid_duration_trip_count AS avg_valid_duration_seconds
    FROM fct_trips
    GROUP BY ROLLUP (start_station_key), member_casual, day_of_week, start_hour
)
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY station_key, member_casual) AS peak_share
FROM cells
QUALIFY rank() OVER (PARTITION BY station_key, member_casual ORDER BY trip_count DESC, day_of_week, start_hour) = 1
