-- Trip measures by weekday, start hour and segment.
-- uses: fct_trips
SELECT format('{}|{}|{}', day_of_week, start_hour, member_casual) AS mart_key, * EXCLUDE (seconds), count() AS trip_count,
    count(seconds) AS valid_duration_trip_count, sum(seconds) / count(seconds) AS avg_valid_duration_seconds
FROM (
    SELECT isodow(started_at) % 7 AS day_of_week, strftime(started_at, '%A') AS day_name,
        hour(started_at) AS start_hour, member_casual, valid_duration_seconds AS seconds
    FROM fct_trips
)
GROUP BY ALL
