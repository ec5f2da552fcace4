-- Every day from the earliest to the latest readable trip time.
-- uses: stg_trips
WITH days AS (
    SELECT unnest(range(min(moment)::DATE, max(moment)::DATE + 1, INTERVAL 24 HOURS))::DATE AS date_day
    FROM (SELECT unnest([started_at, ended_at]) AS moment FROM stg_trips)
)
SELECT replace(date_day::VARCHAR, '-', '')::INTEGER AS date_key, date_day, year(date_day) AS calendar_year,
    month(date_day) AS calendar_month, day(date_day) AS day_of_month, isodow(date_day) % 7 AS day_of_week,
    strftime(date_day, '%A') AS day_name
FROM days
