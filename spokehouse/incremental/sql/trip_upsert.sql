-- The rides with a single version, after each has been replaced by its single newest delivered one.
-- uses: fct_trips, delivered_trips
WITH loaded AS (
    FROM fct_trips QUALIFY count() OVER (PARTITION BY ride_id) = 1
), offered AS (
    SELECT * EXCLUDE (issued_at, delivery_id)
    FROM delivered_trips
    QUALIFY count() OVER (PARTITION BY ride_id ORDER BY issued_at DESC, delivery_id DESC) = 1
), changed AS (
    FROM offered EXCEPT FROM loaded
)
SELECT ride_id, member_casual, started_at, ended_at, end_station_key, duration_seconds, source_file, merge_action
FROM (
    SELECT *, if(ride_id IN (SELECT ride_id FROM loaded), 'updated', 'inserted') AS merge_action FROM changed
    UNION ALL
    SELECT *, 'unchanged' FROM loaded ANTI JOIN changed USING (ride_id)
)
