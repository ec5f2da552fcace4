-- Each start station's monthly rank beside that of the month before.
-- uses: fct_trips
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY first_day ORDER BY trip_count DESC, station_key) AS demand_rank
    FROM (
        SELECT start_station_key AS station_key, date_trunc('month', started_at) AS first_day, count() AS trip_count
        FROM fct_trips
        WHERE start_station_key <> 'unknown'
        GROUP BY ALL
    )
)
SELECT later.station_key, strftime(later.first_day, '%Y%m')::INTEGER AS start_month, later.trip_count, later.demand_rank,
    coalesce(earlier.trip_count, 0) AS previous_trip_count, earlier.demand_rank - later.demand_rank AS rank_change
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.station_key = later.station_key AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
