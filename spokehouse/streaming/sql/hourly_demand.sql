-- Trips per start hour and segment, with those filed late counted apart.
-- uses: fct_trips
SELECT date_trunc('hour', started_at) AS hour_start, member_casual, count() FILTER (NOT is_late) AS trip_count,
    count() FILTER (NOT is_late AND start_station_key = 'unknown') AS unknown_start_count,
    count() FILTER (NOT is_late AND NOT duration_is_valid) AS invalid_duration_count,
    count() FILTER (is_late) AS late_trip_count
FROM (
    SELECT *,
        (source_month SIMILAR TO '\d{6}' AND started_at < try_strptime(source_month, '%Y%m') - INTERVAL 24 HOURS) IS TRUE
            AS is_late
    FROM fct_trips
)
GROUP BY ALL
