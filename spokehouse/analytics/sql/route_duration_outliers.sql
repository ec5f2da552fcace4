-- Trips more than three quartile ranges outside the quartiles of their route.
-- uses: fct_trips
WITH rides AS (
    SELECT ride_id, source_file, start_station_key, end_station_key, duration_seconds
    FROM fct_trips
    WHERE duration_is_valid AND start_station_key <> end_station_key AND 'unknown' NOT IN (start_station_key, end_station_key)
), routes AS (
    SELECT start_station_key, end_station_key, list_sort(list(duration_seconds))[(count() + 3) // 4] AS q1_seconds,
        list_sort(list(duration_seconds))[(3 * count() + 3) // 4] AS q3_seconds, count() AS route_trip_count
    FROM rides
    GROUP BY ALL
)
FROM rides JOIN routes USING (start_station_key, end_station_key)
WHERE route_trip_count >= 10
    AND greatest(duration_seconds - q3_seconds, q1_seconds - duration_seconds) > 3 * (q3_seconds - q1_seconds)
