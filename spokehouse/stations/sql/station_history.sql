-- Runs of consecutive documents that list a station with equal attributes.
-- uses: validate_station_feeds, station_listings
WITH documents AS (
    SELECT max(feed_id) AS feed_id, row_number() OVER fetches AS place, lead(fetched_at) OVER fetches AS next_fetch
    FROM station_feeds SEMI JOIN (FROM validate_station_feeds WHERE status = 'ok') USING (feed_id)
    GROUP BY system_id, fetched_at
    WINDOW fetches AS (PARTITION BY system_id ORDER BY fetched_at)
), listed AS (
    SELECT *, place - row_number() OVER (PARTITION BY system_id, station_id, attributes ORDER BY place) AS run
    FROM station_listings JOIN documents USING (feed_id)
), runs AS (
    SELECT system_id, station_id, attributes, min(fetched_at) AS valid_from, last(next_fetch ORDER BY place) AS valid_to
    FROM listed
    GROUP BY system_id, station_id, attributes, run
)
SELECT system_id, station_id, (row_number() OVER versions)::INTEGER AS version_number, attributes.*, valid_from, valid_to,
    CASE WHEN lead(valid_from) OVER versions = valid_to THEN 'changed' WHEN valid_to NOTNULL THEN 'removed' END AS ended_by
FROM runs
WINDOW versions AS (PARTITION BY system_id, station_id ORDER BY valid_from)
