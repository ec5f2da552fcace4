-- The key values that a model holds more than once.
-- uses: checked_values
SELECT model, column_name, cell AS key_value, count() AS row_count
FROM checked_values
WHERE cell NOTNULL AND (
    column_name IN ('station_id', 'date_key', 'ride_id', 'mart_key') OR (model = 'dim_station' AND column_name = 'station_key')
)
GROUP BY ALL
HAVING row_count > 1
