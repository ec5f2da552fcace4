-- The cleaned attributes of the last object with each id in each sound document.
-- uses: feed_objects
WITH raw_stations AS (
    SELECT object AS station_json, struct_pack(feed_id, system_id, fetched_at, object_number) AS source_snapshot,
        0 AS snapshot_last_updated
    FROM feed_objects
)
SELECT source_snapshot.*, station_id,
    struct_pack(station_name, latitude, longitude, capacity, has_kiosk, station_type) AS attributes
FROM <stg_stations>
WHERE station_id NOTNULL
QUALIFY row_number() OVER (PARTITION BY source_snapshot.feed_id, station_id ORDER BY source_snapshot.object_number DESC) = 1
