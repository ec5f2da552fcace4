-- Pairs of a trip station and a snapshot station with a name in common.
-- uses: station_sightings, named_snapshot
SELECT historical_station_id, station_id AS gbfs_station_id, count(DISTINCT normalized_name) AS shared_names,
    count() OVER (PARTITION BY historical_station_id) AS candidate_count, count() OVER (PARTITION BY station_id) AS claimed_by
FROM station_sightings JOIN named_snapshot USING (normalized_name)
GROUP BY historical_station_id, station_id
