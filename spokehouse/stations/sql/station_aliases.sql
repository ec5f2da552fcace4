-- The names of each trip station.
-- uses: station_sightings, station_matches
SELECT historical_station_id, station_name, normalized_name, count() AS observation_count,
    min(seen_at) AS first_seen, max(seen_at) AS last_seen, station_name = historical_station_name AS is_latest
FROM station_sightings JOIN station_matches USING (historical_station_id)
WHERE station_name NOTNULL
GROUP BY ALL
