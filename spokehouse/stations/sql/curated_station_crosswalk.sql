-- The best option of each trip station.
-- uses: station_matches, proposed_matches, review_verdicts
WITH options AS (
    SELECT 'review' AS match_method, * FROM review_verdicts WHERE is_same
    UNION ALL BY NAME
    FROM proposed_matches ANTI JOIN (FROM review_verdicts WHERE NOT is_same) USING (historical_station_id, gbfs_station_id)
    UNION ALL BY NAME
    SELECT 'none' AS match_method, historical_station_id FROM station_matches
)
SELECT historical_station_id, gbfs_station_id, match_method
FROM options SEMI JOIN station_matches USING (historical_station_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY historical_station_id
    ORDER BY list_position(['review', 'name', 'geo', 'none'], match_method), reviewed_at DESC, review_id DESC
)
