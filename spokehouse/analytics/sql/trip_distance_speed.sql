-- Distances and speeds by bike type, segment and 500 m band.
-- uses: fct_trips
WITH located AS MATERIALIZED (
    FROM fct_trips
    WHERE duration_is_valid AND abs(COLUMNS('_latitude')) <= 90 AND abs(COLUMNS('_longitude')) <= 180
        AND (start_latitude <> 0 OR start_longitude <> 0) AND (end_latitude <> 0 OR end_longitude <> 0)
), measured AS (
    SELECT *, 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(end_latitude - start_latitude) / 2) ^ 2
        + cos(radians(start_latitude)) * cos(radians(end_latitude)) * sin(radians(end_longitude - start_longitude) / 2) ^ 2
    ))) AS metres
    FROM located
)
SELECT rideable_type, member_casual, least(floor(metres / 500), 20)::INTEGER AS distance_band, count() AS trip_count,
    avg(metres) AS avg_distance_m, 3.6 * sum(metres) / sum(duration_seconds) AS speed_kmh,
    count() FILTER (3.6 * metres / duration_seconds > 45) AS too_fast_count
FROM measured
GROUP BY ALL
