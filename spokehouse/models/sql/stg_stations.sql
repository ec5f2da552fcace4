-- Snapshot objects with their typed attributes.
WITH keyed AS (
    SELECT *, if(json_valid(station_json), station_json, NULL) AS object FROM raw_stations
), cleaned AS (
    SELECT *,
        [
            nullif(regexp_replace(text, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '')
            FOR text IN json_extract_string(object, ['station_id', 'name', 'short_name', 'external_id', 'station_type'])
        ] AS texts,
        [TRY_CAST(text AS DOUBLE) FOR text IN json_extract_string(object, ['lat', 'lon', 'capacity'])] AS numbers
    FROM keyed
)
SELECT station_json, texts[1] AS station_id, texts[2] AS station_name, texts[3] AS short_name, texts[4] AS external_id,
    numbers[1] AS latitude, numbers[2] AS longitude, TRY_CAST(round(numbers[3]) AS INTEGER) AS capacity,
    TRY_CAST(object ->> 'has_kiosk' AS BOOLEAN) AS has_kiosk, texts[5] AS station_type,
    source_snapshot, snapshot_last_updated,
    to_timestamp(if(snapshot_last_updated BETWEEN -62135596800 AND 253402300799, snapshot_last_updated, NULL))
        AS snapshot_updated_at
FROM cleaned
