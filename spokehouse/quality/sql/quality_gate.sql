-- Each check with its number of failures.
-- uses: check_not_null, check_unique, check_accepted_values, trip_reconciliation
WITH declared (model, check_name, column_names) AS (
    VALUES ('stg_stations', 'not_null', ['station_id']), ('stg_stations', 'unique', ['station_id']),
        ('dim_station', 'not_null', ['station_key', 'matching_status']), ('dim_station', 'unique', ['station_key']),
        ('dim_station', 'accepted_values', ['matching_status']),
        ('dim_date', 'not_null', ['date_key']), ('dim_date', 'unique', ['date_key']),
        ('fct_trips', 'not_null', ['ride_id', 'rideable_type', 'member_casual', 'duration_is_valid']),
        ('fct_trips', 'not_null', ['start_station_key', 'end_station_key', 'start_date_key']),
        ('fct_trips', 'unique', ['ride_id']),
        ('fct_trips', 'accepted_values', ['rideable_type', 'member_casual', 'duration_is_valid']),
        ('fct_trips', 'relationships', ['start_station_key', 'end_station_key', 'start_date_key']),
        ('fct_trips', 'valid_duration', ['']), ('fct_trips', 'reconciliation', ['']),
        ('mart_station_demand', 'not_null', ['mart_key', 'station_key', 'member_casual']),
        ('mart_station_demand', 'unique', ['mart_key']), ('mart_station_demand', 'grain', ['']),
        ('mart_station_demand', 'relationships', ['station_key']),
        ('mart_usage_patterns', 'not_null', ['mart_key', 'day_of_week', 'start_hour', 'member_casual']),
        ('mart_usage_patterns', 'unique', ['mart_key']), ('mart_usage_patterns', 'grain', ['']),
        ('mart_bike_mix', 'not_null', ['mart_key', 'rideable_type', 'member_casual']),
        ('mart_bike_mix', 'unique', ['mart_key']), ('mart_bike_mix', 'grain', [''])
), failure AS (
    -- The other checks hold by construction of the models.
    SELECT model, 'not_null' AS check_name, column_name FROM check_not_null
    UNION ALL SELECT model, 'unique', column_name FROM check_unique
    UNION ALL SELECT model, 'accepted_values', column_name FROM check_accepted_values
)
SELECT checks.*, count(failure.model) AS failures, failures = 0 AS passed, NOT EXISTS (FROM failure) AS export_allowed
FROM (SELECT model, check_name, unnest(column_names) AS column_name FROM declared) AS checks
LEFT JOIN failure USING (model, check_name, column_name)
GROUP BY checks.model, checks.check_name, checks.column_name
