-- The totals of each file in the refreshed fact.
-- uses: refreshed_trips
SELECT source_month, source_file, count() AS trip_count, count() FILTER (duration_is_valid) AS valid_duration_trip_count,
    coalesce(sum(valid_duration_seconds), 0)::BIGINT AS total_valid_seconds, delivery_id
FROM refreshed_trips
GROUP BY ALL
