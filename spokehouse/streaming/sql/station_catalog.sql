-- Each station's newest listing, and whether that is in its system's newest sound document.
-- uses: validate_station_feeds, station_listings
WITH newest AS (
    SELECT last(feed_id ORDER BY fetched_at, feed_id)
    FROM station_feeds SEMI JOIN (FROM validate_station_feeds WHERE status = 'ok') USING (feed_id)
    GROUP BY system_id
)
SELECT system_id, station_id, attributes.*, fetched_at AS last_seen, feed_id IN (FROM newest) AS is_listed
FROM station_listings
QUALIFY row_number() OVER (PARTITION BY system_id, station_id ORDER BY fetched_at DESC, feed_id DESC) = 1
