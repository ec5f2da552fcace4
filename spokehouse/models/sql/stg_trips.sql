-- Raw trips with trimmed text, and with null for each time or number that is not readable.
WITH shaped AS (
    SELECT
        nullif(regexp_replace(COLUMNS([
            'ride_id', 'rideable_type', 'start_station_name', 'start_station_id', 'end_station_name', 'end_station_id',
            'member_casual'
        ]), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS "\0",
        regexp_extract(
            COLUMNS(['started_at', 'ended_at']),
            '^\s*(\d{4}(?:-\d\d?-|/\d\d?/)\d\d?)'
            || '(?:[ T]((?:[01]?\d|2[0-3]):\d\d?(?::\d\d?(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?)?\s*$',
            ['day', 'clock']
        ) AS "\0",
        TRY_CAST(
            regexp_extract(COLUMNS(['start_lat', 'start_lng', 'end_lat', 'end_lng']),
                '(?i)^\s*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan)\s*$', 1)
            AS DOUBLE
        ) AS "\0",
        COLUMNS('^source_')
    FROM raw_trips
), timed AS (
    SELECT *, [
        if(part.day LIKE '0000%', NULL, TRY_CAST(trim(part.day || ' ' || part.clock) AS TIMESTAMP))
        FOR part IN [started_at, ended_at]
    ] AS times
    FROM shaped
)
SELECT ride_id, rideable_type, times[1] AS started_at, times[2] AS ended_at,
    start_station_name, start_station_id, end_station_name, end_station_id,
    start_lat AS start_latitude, start_lng AS start_longitude, end_lat AS end_latitude, end_lng AS end_longitude,
    member_casual, COLUMNS('^source_')
FROM timed
