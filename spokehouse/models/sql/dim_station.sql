-- Trip stations with the attributes of their match, and the unknown member.
-- uses: station_matches, named_snapshot
SELECT 'historical:' || historical_station_id AS station_key, station_matches.*, station_name AS gbfs_station_name,
    latitude, longitude, capacity, has_kiosk, station_type, snapshot_updated_at AS gbfs_snapshot_updated_at
FROM station_matches LEFT JOIN named_snapshot ON station_id = gbfs_station_id
UNION ALL BY NAME
FROM (VALUES ('unknown', 'Unknown station', 'unknown')) AS member (station_key, historical_station_name, matching_status)
