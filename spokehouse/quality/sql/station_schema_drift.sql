-- The keys and JSON types of station objects.
-- uses: feed_objects
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
        AS json_type,
    count() AS object_count, count(DISTINCT system_id) AS system_count,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field_name IN ('station_id', 'name', 'short_name', 'external_id', 'lat', 'lon', 'capacity', 'has_kiosk', 'station_type')
        AS is_staged
FROM (
    SELECT *, json_type(object, field_name) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(object))) AS field_name FROM feed_objects)
)
GROUP BY ALL
