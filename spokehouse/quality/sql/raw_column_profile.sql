-- Null, blank, unreadable and distinct values by month and column.
-- uses: stg_trips
WITH received AS (
    SELECT source_month, column_name, count() AS row_count, count() - count(cell) AS null_count,
        count() FILTER (cell SIMILAR TO '\p{Zs}*') AS blank_count
    FROM raw_trips UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_month, source_file))))
    GROUP BY ALL
), cleaned AS (
    SELECT source_month, replace(replace(name, 'latitude', 'lat'), 'longitude', 'lng') AS column_name,
        count() - count(cell) AS nulls,
        count(DISTINCT if(name LIKE '%itude' AND cell = '-0.0', '0.0', cell)) AS distinct_count
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_trips)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (source_month, source_file))))
    GROUP BY ALL
)
SELECT received.*, nulls - null_count - blank_count AS unreadable_count, distinct_count
FROM received JOIN cleaned USING (source_month, column_name)
