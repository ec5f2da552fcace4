-- Each station's daily flows and the extremes of its running balance.
-- uses: fct_trips
WITH moves AS (
    SELECT unnest([start_station_key, end_station_key]) AS station_key, unnest([started_at, ended_at]) AS moment,
        unnest([-1, 1]) AS step
    FROM fct_trips
    WHERE duration_is_valid
), running AS (
    SELECT *, sum(step) OVER (PARTITION BY station_key, moment::DATE ORDER BY moment)::BIGINT AS balance
    FROM moves
    WHERE station_key <> 'unknown'
)
SELECT station_key, moment::DATE AS date_day, count() FILTER (step < 0) AS departures, count() FILTER (step > 0) AS arrivals,
    sum(step)::BIGINT AS net_flow, least(min(balance), 0) AS lowest_balance, greatest(max(balance), 0) AS highest_balance
FROM running
GROUP BY ALL
