-- Each station with the first one of the same name whose departures began after its own had ended.
-- uses: fct_trips
WITH bearers AS (
    SELECT DISTINCT start_station_key AS key, lower(regexp_replace(start_station_name, '\p{Zs}*\**$', '')) AS name,
        min(started_at) OVER station AS opened, max(started_at) OVER station AS closed
    FROM fct_trips
    WHERE start_station_key <> 'unknown'
    WINDOW station AS (PARTITION BY start_station_key)
)
SELECT DISTINCT earlier.key AS station_key, earlier.closed AS last_departure,
    later.key AS successor_key, later.opened AS successor_first_departure
FROM bearers AS earlier JOIN bearers AS later ON later.name = earlier.name AND later.opened > earlier.closed
WHERE earlier.name <> ''
QUALIFY row_number() OVER (PARTITION BY earlier.key, earlier.name ORDER BY later.opened, later.key) = 1
