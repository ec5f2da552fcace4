-- The loaded rows of each reissued file against those of its newest delivery.
-- uses: newest_deliveries
WITH loaded AS (
    SELECT * EXCLUDE (source_month) FROM raw_trips
), delivered AS (
    SELECT * EXCLUDE (source_month, issued_at, delivery_id)
    FROM trip_reissues SEMI JOIN newest_deliveries USING (source_file, issued_at, delivery_id)
), fates AS (
    SELECT source_file, 'common' AS fate FROM (FROM loaded INTERSECT ALL FROM delivered)
    UNION ALL SELECT source_file, 'removed' FROM (FROM loaded EXCEPT ALL FROM delivered)
    UNION ALL SELECT source_file, 'added' FROM (FROM delivered EXCEPT ALL FROM loaded)
)
SELECT source_file, delivery_id, count() FILTER (fate <> 'added') AS old_rows, count() FILTER (fate <> 'removed') AS new_rows,
    count() FILTER (fate = 'common') AS common_rows, count() FILTER (fate = 'removed') AS removed_rows,
    count() FILTER (fate = 'added') AS added_rows, bool_and(fate = 'common') AS is_equal
FROM newest_deliveries JOIN fates USING (source_file)
GROUP BY ALL
