-- The pairs that matching by name and matching by place propose.
-- uses: station_matches, station_geo_crosswalk
FROM (
    SELECT 'name' AS match_method, historical_station_id, gbfs_station_id FROM station_matches
    UNION ALL
    SELECT 'geo', historical_station_id, gbfs_station_id FROM station_geo_crosswalk
)
WHERE gbfs_station_id NOTNULL
