-- Every row of the raw trips and of the six stored models as text, with the trips that it stands for.
-- uses: fct_trips, dim_date, dim_station, mart_station_demand, mart_usage_patterns, mart_bike_mix
SELECT 'raw_trips' AS table_name, stored::VARCHAR AS content, NULL::BIGINT AS trips FROM raw_trips AS stored
UNION ALL SELECT 'fct_trips', stored::VARCHAR, 1 FROM fct_trips AS stored
UNION ALL SELECT 'dim_date', stored::VARCHAR, NULL FROM dim_date AS stored
UNION ALL SELECT 'dim_station', stored::VARCHAR, NULL FROM dim_station AS stored
UNION ALL SELECT 'mart_station_demand', stored::VARCHAR, trip_count FROM mart_station_demand AS stored
UNION ALL SELECT 'mart_usage_patterns', stored::VARCHAR, trip_count FROM mart_usage_patterns AS stored
UNION ALL SELECT 'mart_bike_mix', stored::VARCHAR, trip_count FROM mart_bike_mix AS stored
