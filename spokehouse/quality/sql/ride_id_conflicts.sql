-- Repeated ride ids with the columns in which their versions differ.
-- uses: stg_trips
WITH versions AS (
    SELECT ride_id, source_file, to_json(trip) AS cells
    FROM (SELECT DISTINCT * FROM stg_trips WHERE ride_id NOTNULL AND started_at NOTNULL) AS trip
    QUALIFY count() OVER (PARTITION BY ride_id) > 1
), compared AS (
    SELECT ride_id, name, list_position(json_keys(cells), name) AS place, count() AS version_count,
        count(DISTINCT source_file) AS file_count, count(DISTINCT [cells ->> name]) AS spellings
    FROM (SELECT *, unnest(json_keys(cells)) AS name FROM versions)
    GROUP BY ALL
)
SELECT ride_id, version_count, file_count,
    coalesce(string_agg(name, ',' ORDER BY place) FILTER (spellings > 1 AND name NOT LIKE 'source%'), '')
        AS differing_columns,
    if(differing_columns = '', 'refiled', 'conflicting') AS conflict_kind
FROM compared
GROUP BY ride_id, version_count, file_count
