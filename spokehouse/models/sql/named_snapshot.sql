-- Snapshot stations with an id and a name.
-- uses: stg_stations
SELECT *, lower(regexp_replace(station_name, '\p{Zs}*\**$', '')) AS normalized_name
FROM stg_stations
WHERE station_id NOTNULL AND station_name NOTNULL
