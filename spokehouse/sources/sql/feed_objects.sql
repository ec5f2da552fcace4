-- Each station object of the sound documents.
-- uses: validate_station_feeds
SELECT * EXCLUDE (objects), generate_subscripts(objects, 1)::INTEGER AS object_number, unnest(objects) AS object
FROM (
    SELECT feed_id, system_id, fetched_at, json_extract(payload, '$.data.stations[*]') AS objects
    FROM station_feeds
    WHERE json_valid(payload) AND feed_id IN (SELECT feed_id FROM validate_station_feeds WHERE status = 'ok')
)
