-- The values outside their column's list.
-- uses: checked_values
SELECT model, column_name, cell AS bad_value, count() AS row_count
FROM checked_values JOIN (
    VALUES ('dim_station', 'matching_status', ['matched', 'unmatched', 'ambiguous', 'unknown']),
        ('fct_trips', 'rideable_type', ['classic_bike', 'electric_bike']),
        ('fct_trips', 'member_casual', ['member', 'casual']),
        ('fct_trips', 'duration_is_valid', ['true', 'false'])
) AS lists (model, column_name, accepted) USING (model, column_name)
WHERE cell NOTNULL AND NOT list_contains(accepted, cell)
GROUP BY ALL
