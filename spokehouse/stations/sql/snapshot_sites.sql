-- Snapshot stations with an id and a usable position.
-- uses: stg_stations
SELECT station_id, latitude AS north, longitude AS east
FROM stg_stations
WHERE station_id NOTNULL AND north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180 AND NOT (north = 0 AND east = 0)
