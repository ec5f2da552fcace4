-- How a full build from the corrected raw trips differs from one from the loaded ones.
-- uses: newest_deliveries
WITH corrected AS (
    FROM raw_trips ANTI JOIN newest_deliveries USING (source_file)
    UNION ALL
    SELECT * EXCLUDE (delivery_id, issued_at)
    FROM trip_reissues SEMI JOIN newest_deliveries USING (source_file, issued_at, delivery_id)
), copies AS (
    SELECT table_name, count() FILTER (NOT is_new) AS earlier, count() FILTER (is_new) AS later,
        sum(trips) FILTER (is_new) AS trips
    FROM (
        SELECT *, false AS is_new FROM <warehouse_rows>
        UNION ALL (WITH raw_trips AS (FROM corrected) SELECT *, true FROM <warehouse_rows>)
    )
    GROUP BY table_name, content
), tables (table_name, no_trips) AS (
    VALUES ('raw_trips', NULL), ('fct_trips', 0), ('dim_date', NULL), ('dim_station', NULL),
        ('mart_station_demand', 0), ('mart_usage_patterns', 0), ('mart_bike_mix', 0)
)
SELECT table_name, coalesce(sum(earlier), 0)::BIGINT AS rows_before, coalesce(sum(later), 0)::BIGINT AS rows_after,
    sum(greatest(earlier - later, 0))::BIGINT AS removed_rows, sum(greatest(later - earlier, 0))::BIGINT AS added_rows,
    coalesce(sum(trips), no_trips)::BIGINT AS trip_count
FROM tables LEFT JOIN copies USING (table_name)
GROUP BY table_name, no_trips
