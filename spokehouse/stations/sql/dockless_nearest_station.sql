-- The nearest snapshot station within 500 m of each trip start or end without a station.
-- uses: located_ends, snapshot_sites
WITH dockless AS (
    SELECT * EXCLUDE (station_key) FROM located_ends WHERE station_key = 'unknown'
), nearest AS (
    SELECT latitude, longitude, station_id AS gbfs_station_id, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(north - latitude) / 2) ^ 2
        + cos(radians(north)) * cos(radians(latitude)) * sin(radians(east - longitude) / 2) ^ 2
    ))) AS distance_m
    FROM (SELECT DISTINCT latitude, longitude FROM dockless)
    JOIN snapshot_sites ON north BETWEEN latitude - 0.005 AND latitude + 0.005
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_m, station_id) = 1
)
FROM dockless LEFT JOIN nearest USING (latitude, longitude)
