-- Each trip station's median position and the snapshot stations within 100 m of it.
-- uses: located_ends, snapshot_sites
WITH places AS (
    SELECT station_key[12:] AS historical_station_id, list_sort(list(latitude))[(count() + 1) // 2] AS latitude,
        list_sort(list(longitude))[(count() + 1) // 2] AS longitude
    FROM located_ends
    WHERE station_key <> 'unknown'
    GROUP BY station_key
), near AS (
    SELECT historical_station_id, station_id, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(north - latitude) / 2) ^ 2
        + cos(radians(north)) * cos(radians(latitude)) * sin(radians(east - longitude) / 2) ^ 2
    ))) AS metres
    FROM places JOIN snapshot_sites ON north BETWEEN latitude - 0.001 AND latitude + 0.001
    WHERE metres <= 100
)
SELECT places.*, first(station_id ORDER BY metres, station_id) AS gbfs_station_id, min(metres) AS distance_m,
    count(DISTINCT station_id) AS candidate_count
FROM places LEFT JOIN near USING (historical_station_id)
GROUP BY ALL
