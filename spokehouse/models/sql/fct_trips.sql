-- The distinct staged rows that have a ride id and a start, with their keys and durations.
-- uses: stg_trips
SELECT DISTINCT ride_id, rideable_type, member_casual, started_at, ended_at,
    (year(started_at) * 10000 + month(started_at) * 100 + day(started_at))::INTEGER AS start_date_key,
    coalesce('historical:' || start_station_id, 'unknown') AS start_station_key,
    coalesce('historical:' || end_station_id, 'unknown') AS end_station_key,
    start_station_name, end_station_name, start_latitude, start_longitude, end_latitude, end_longitude,
    epoch(date_trunc('second', ended_at))::BIGINT - epoch(date_trunc('second', started_at))::BIGINT AS duration_seconds,
    (duration_seconds BETWEEN 1 AND 86400) IS TRUE AS duration_is_valid,
    if(duration_is_valid, duration_seconds, NULL) AS valid_duration_seconds,
    -- source_month and source_file, and the identity of the delivery where a statement adds it.
    COLUMNS('^source_')
FROM stg_trips
WHERE ride_id NOTNULL AND started_at NOTNULL
