-- The groups of equal staged rows that lose rows on the way to the fact.
-- uses: stg_trips
SELECT ride_id, started_at, ended_at, source_month, source_file,
    CASE WHEN ride_id ISNULL THEN 'missing_ride_id' WHEN started_at ISNULL THEN 'unreadable_start' ELSE 'duplicate' END
        AS reason,
    copies - (reason = 'duplicate')::INTEGER AS rows_dropped
FROM (SELECT *, count() AS copies FROM stg_trips GROUP BY ALL)
WHERE rows_dropped > 0
