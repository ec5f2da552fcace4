-- Each day's trips against the same weekday in the four weeks before.
-- uses: fct_trips
WITH days AS (
    SELECT unnest(range(min(started_at)::DATE, max(started_at)::DATE + 1, INTERVAL 24 HOURS))::DATE AS date_day FROM fct_trips
), daily AS (
    SELECT date_day, count(ride_id) AS trip_count FROM days LEFT JOIN fct_trips ON started_at::DATE = date_day GROUP BY ALL
), compared AS (
    SELECT today.*, if(count(earlier.date_day) = 4, avg(earlier.trip_count), NULL) AS baseline
    FROM daily AS today LEFT JOIN daily AS earlier ON today.date_day - earlier.date_day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN baseline ISNULL THEN 'no_baseline'
    WHEN 2 * trip_count < baseline THEN 'low'
    WHEN trip_count > 2 * baseline THEN 'high'
    ELSE 'ok'
END AS volume_status
FROM compared
