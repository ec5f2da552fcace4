-- Stations and their sightings by matching status.
-- uses: station_matches, station_sightings
SELECT matching_status, count(DISTINCT historical_station_id) AS station_count, count() AS observation_count,
    count(DISTINCT gbfs_station_id) AS snapshot_station_count
FROM station_matches JOIN station_sightings USING (historical_station_id)
GROUP BY matching_status
