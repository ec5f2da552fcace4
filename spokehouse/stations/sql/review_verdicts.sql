-- The newest decided review of each pair.
FROM station_reviews
WHERE is_same NOTNULL
QUALIFY row_number() OVER (PARTITION BY historical_station_id, gbfs_station_id ORDER BY reviewed_at DESC, review_id DESC) = 1
