-- The rows and trips in each model.
-- uses: stg_trips, stg_stations, fct_trips, dim_date, dim_station
-- uses: mart_station_demand, mart_usage_patterns, mart_bike_mix
SELECT 'stg_trips' AS model, 'view' AS stored_as, count() AS row_count, NULL::BIGINT AS trip_count FROM stg_trips
UNION ALL SELECT 'stg_stations', 'view', count(), NULL FROM stg_stations
UNION ALL SELECT 'fct_trips', 'table', count(), count() FROM fct_trips
UNION ALL SELECT 'dim_date', 'table', count(), NULL FROM dim_date
UNION ALL SELECT 'dim_station', 'table', count(), NULL FROM dim_station
UNION ALL SELECT 'mart_station_demand', 'table', count(), coalesce(sum(trip_count), 0)::BIGINT FROM mart_station_demand
UNION ALL SELECT 'mart_usage_patterns', 'table', count(), coalesce(sum(trip_count), 0)::BIGINT FROM mart_usage_patterns
UNION ALL SELECT 'mart_bike_mix', 'table', count(), coalesce(sum(trip_count), 0)::BIGINT FROM mart_bike_mix
