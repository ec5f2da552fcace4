-- Each matching method against the verdicts.
-- uses: proposed_matches, review_verdicts
WITH proposed AS (
    FROM proposed_matches
    UNION ALL
    SELECT 'both', historical_station_id, gbfs_station_id FROM proposed_matches GROUP BY ALL HAVING count() = 2
)
SELECT match_method, count(proposed.gbfs_station_id) AS proposed_pairs,
    count() FILTER (is_same) AS confirmed_pairs, count() FILTER (NOT is_same) AS refuted_pairs,
    (SELECT count() FROM review_verdicts WHERE is_same) - confirmed_pairs AS missed_pairs,
    refuted_pairs / nullif(count(is_same), 0) AS error_rate
FROM (VALUES ('name'), ('geo'), ('both')) AS methods (match_method)
LEFT JOIN proposed USING (match_method)
LEFT JOIN review_verdicts USING (historical_station_id, gbfs_station_id)
GROUP BY match_method
