-- Where the raw rows of each month, and of all months, end up.
-- uses: stg_trips, fct_trips
WITH entries AS (
    SELECT source_month, 'raw' AS kind FROM raw_trips
    UNION ALL SELECT source_month, 'repeat' FROM (FROM stg_trips EXCEPT ALL SELECT DISTINCT * FROM stg_trips)
    UNION ALL SELECT source_month, 'excluded' FROM (SELECT DISTINCT * FROM stg_trips) WHERE ride_id ISNULL OR started_at ISNULL
    UNION ALL SELECT source_month, 'fact' FROM fct_trips
)
SELECT source_month, count() FILTER (kind = 'raw') AS raw_rows, count() FILTER (kind = 'repeat') AS duplicate_rows_removed,
    count() FILTER (kind = 'excluded') AS excluded_rows, count() FILTER (kind = 'fact') AS fact_rows,
    2 * raw_rows = count() AS is_balanced
FROM entries
GROUP BY ROLLUP (source_month)
