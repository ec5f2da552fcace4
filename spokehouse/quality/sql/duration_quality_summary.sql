-- Trips by month, bike type and what is wrong with their duration, if anything.
-- uses: fct_trips
SELECT source_month, rideable_type,
    if(duration_seconds > 86400, 'too_long', coalesce(['negative', 'zero', 'valid'][sign(duration_seconds) + 2], 'no_end'))
        AS duration_quality,
    count() AS trip_count, count() / sum(count()) OVER (PARTITION BY source_month, rideable_type) AS trip_share
FROM fct_trips
GROUP BY source_month, rideable_type, duration_quality
