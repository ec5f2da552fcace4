-- Shares of incomplete and late trips by source month and segment.
-- uses: fct_trips, station_matches
SELECT source_month, member_casual, count() AS trip_count,
    count() FILTER (start_station_key = 'unknown') / count() AS unknown_start_share,
    count() FILTER (end_station_key = 'unknown') / count() AS unknown_end_share,
    count() FILTER (matching_status = 'matched') / count() AS matched_start_share,
    count() FILTER (matching_status = 'ambiguous') / count() AS ambiguous_start_share,
    count() FILTER (NOT duration_is_valid) / count() AS invalid_duration_share,
    count() FILTER (strftime(started_at, '%Y%m') < source_month) / count() AS late_share
FROM fct_trips LEFT JOIN station_matches ON start_station_key = 'historical:' || historical_station_id
GROUP BY ALL
