-- Each station's monthly dock days, and the departures and arrivals while it had docks.
-- uses: fct_trips, station_matches, station_history
WITH versions AS (
    SELECT system_id, station_id, capacity, valid_from,
        coalesce(valid_to, (SELECT date_trunc('month', max(fetched_at)) + INTERVAL 1 MONTH FROM station_feeds)) AS valid_to
    FROM station_history
    WHERE capacity > 0
), stretches AS (
    SELECT system_id, station_id, capacity, strftime(month, '%Y%m')::INTEGER AS usage_month,
        greatest(valid_from, month) AS since, least(valid_to, month + INTERVAL 1 MONTH) AS until
    FROM (SELECT *, unnest(range(date_trunc('month', valid_from), valid_to, INTERVAL 1 MONTH)) AS month FROM versions)
), events AS (
    SELECT gbfs_station_id, departs, moment
    FROM (
        SELECT start_station_key AS key, true AS departs, started_at AS moment FROM fct_trips
        UNION ALL SELECT end_station_key, false, ended_at FROM fct_trips WHERE duration_is_valid
    )
    JOIN station_matches ON key = 'historical:' || historical_station_id
), counted AS (
    SELECT stretches.*, count() FILTER (departs) AS starts, count() FILTER (NOT departs) AS ends
    FROM stretches LEFT JOIN events ON gbfs_station_id = station_id AND since <= moment AND moment < until
    GROUP BY ALL
)
SELECT system_id, station_id, usage_month, sum(capacity * (epoch_us(until) - epoch_us(since))::DOUBLE) / 864e8 AS dock_days,
    sum(starts)::BIGINT AS departures, sum(ends)::BIGINT AS arrivals, (departures + arrivals) / dock_days AS turnover
FROM counted
GROUP BY system_id, station_id, usage_month
