-- Runs of departures from one station that follow each other within 15 minutes.
-- uses: fct_trips
WITH departures AS (
    SELECT start_station_key AS station_key, started_at,
        started_at - lag(started_at) OVER (PARTITION BY start_station_key ORDER BY started_at) AS pause
    FROM fct_trips
    WHERE start_station_key <> 'unknown'
), numbered AS (
    SELECT *, count() FILTER (pause > INTERVAL 15 MINUTES) OVER (PARTITION BY station_key ORDER BY started_at) AS spell
    FROM departures
)
SELECT station_key, min(started_at) AS spell_start, max(started_at) AS spell_end, count() AS trip_count
FROM numbered
GROUP BY station_key, spell
