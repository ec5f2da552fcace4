-- The keys of delivered trips that the dimensions of the loaded trips lack.
-- uses: delivered_trips, dim_station, dim_date
WITH trips AS (
    SELECT DISTINCT * EXCLUDE (issued_at, delivery_id) FROM delivered_trips
), children AS (
    SELECT 'fct_trips' AS model, unnest(['start_station_key', 'end_station_key', 'start_date_key']) AS column_name,
        unnest([start_station_key, end_station_key, start_date_key::VARCHAR]) AS missing_key
    FROM trips
    UNION ALL
    SELECT 'mart_station_demand', 'station_key', start_station_key FROM trips GROUP BY start_station_key, member_casual
)
SELECT *, count() AS orphan_rows
FROM children
WHERE missing_key NOT IN (SELECT station_key FROM dim_station UNION SELECT date_key::VARCHAR FROM dim_date)
GROUP BY ALL
