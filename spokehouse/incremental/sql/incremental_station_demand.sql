-- Station demand over the refreshed fact, against that over the loaded one.
-- uses: refreshed_trips, mart_station_demand
SELECT start_station_key AS station_key, trip.member_casual, count() AS trip_count,
    count() FILTER (duration_is_valid) AS valid_duration_trip_count,
    sum(valid_duration_seconds) / count(valid_duration_seconds) AS avg_valid_duration_seconds,
    count() - coalesce(any_value(earlier.trip_count), 0) AS trip_count_change
FROM refreshed_trips AS trip
LEFT JOIN mart_station_demand AS earlier
    ON earlier.station_key = start_station_key AND earlier.member_casual IS NOT DISTINCT FROM trip.member_casual
GROUP BY start_station_key, trip.member_casual
