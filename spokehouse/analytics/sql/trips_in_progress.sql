-- Fleet use per bike type and hour. The peak is reached when the hour or a trip begins.
-- uses: fct_trips
WITH spans AS (
    SELECT rideable_type, date_trunc('second', started_at) AS began, date_trunc('second', ended_at) AS ended
    FROM fct_trips
    WHERE duration_is_valid
), pieces AS MATERIALIZED (
    SELECT row_number() OVER () AS piece, rideable_type, hour_start, greatest(began, hour_start) AS enters,
        least(ended, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM spans)
), crowded AS (
    SELECT own.*, count() AS under_way
    FROM pieces AS own
    JOIN pieces AS other ON other.hour_start = own.hour_start AND other.rideable_type IS NOT DISTINCT FROM own.rideable_type
    WHERE other.enters <= own.enters AND own.enters < other.leaves
    GROUP BY ALL
)
SELECT rideable_type, hour_start, count() AS active_trips, sum(epoch(leaves - enters))::BIGINT AS ride_seconds,
    max(under_way) AS peak_concurrent
FROM crowded
GROUP BY ALL
