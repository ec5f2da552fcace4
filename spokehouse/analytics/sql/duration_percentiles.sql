-- Exact percentiles of the valid durations by bike type and segment.
-- uses: fct_trips
SELECT rideable_type, member_casual, n AS valid_duration_trip_count,
    ascending[(25 * n + 99) // 100] AS p25_seconds, ascending[(50 * n + 99) // 100] AS p50_seconds,
    ascending[(75 * n + 99) // 100] AS p75_seconds, ascending[(95 * n + 99) // 100] AS p95_seconds,
    ascending[(99 * n + 99) // 100] AS p99_seconds
FROM (
    SELECT rideable_type, member_casual, count(valid_duration_seconds) AS n,
        list(valid_duration_seconds ORDER BY valid_duration_seconds NULLS LAST) AS ascending
    FROM fct_trips
    GROUP BY ALL
)
