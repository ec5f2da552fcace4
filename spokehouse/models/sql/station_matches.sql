-- Each trip station's latest name, and the snapshot station that its names lead to if there is just one.
-- uses: station_sightings, named_snapshot
SELECT historical_station_id,
    any_value(seen.station_name ORDER BY seen_at DESC NULLS LAST, seen.station_name) AS historical_station_name,
    ['unmatched', 'matched', 'ambiguous'][least(count(DISTINCT station_id), 2) + 1] AS matching_status,
    if(count(DISTINCT station_id) = 1, any_value(station_id), NULL) AS gbfs_station_id
FROM station_sightings AS seen LEFT JOIN named_snapshot USING (normalized_name)
GROUP BY historical_station_id
