-- Every value of every checked column as text, with the label and origin of its row.
-- uses: stg_stations, dim_station, dim_date, fct_trips, mart_station_demand, mart_usage_patterns, mart_bike_mix
WITH checked AS (
    SELECT 'stg_stations' AS model, station_name AS row_label, source_snapshot AS origin,
        to_json(struct_pack(station_id)) AS cells
    FROM stg_stations
    UNION ALL SELECT 'dim_station', station_key, NULL, to_json(struct_pack(station_key, matching_status)) FROM dim_station
    UNION ALL SELECT 'dim_date', date_day::VARCHAR, NULL, to_json(struct_pack(date_key)) FROM dim_date
    UNION ALL
    SELECT 'fct_trips', ride_id, source_file, to_json(struct_pack(
        ride_id, rideable_type, member_casual, start_station_key, end_station_key, start_date_key, duration_is_valid
    ))
    FROM fct_trips
    UNION ALL
    SELECT 'mart_station_demand', station_key, NULL, to_json(struct_pack(mart_key, station_key, member_casual))
    FROM mart_station_demand
    UNION ALL
    SELECT 'mart_usage_patterns', day_of_week || '|' || start_hour, NULL,
        to_json(struct_pack(mart_key, day_of_week, start_hour, member_casual))
    FROM mart_usage_patterns
    UNION ALL
    SELECT 'mart_bike_mix', rideable_type, NULL, to_json(struct_pack(mart_key, rideable_type, member_casual))
    FROM mart_bike_mix
)
SELECT model, column_name, row_label, origin, cells ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM checked)
