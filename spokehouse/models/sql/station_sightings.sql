-- Each trip start or end that has a station id, with its name and time.
-- uses: stg_trips
SELECT *, lower(regexp_replace(station_name, '\p{Zs}*\**$', '')) AS normalized_name
FROM (
    SELECT unnest([start_station_id, end_station_id]) AS historical_station_id,
        unnest([start_station_name, end_station_name]) AS station_name, unnest([started_at, ended_at]) AS seen_at
    FROM stg_trips
)
WHERE historical_station_id NOTNULL
