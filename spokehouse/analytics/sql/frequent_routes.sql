-- The routes with at least a thousandth of the trips between stations.
-- uses: fct_trips
SELECT start_station_key, end_station_key, count() AS estimated_trips, (sum(count()) OVER ())::BIGINT AS total_trips
FROM fct_trips
WHERE 'unknown' NOT IN (start_station_key, end_station_key)
GROUP BY start_station_key, end_station_key
QUALIFY estimated_trips >= total_trips / 1000
