-- The fact as a full rebuild would give it with each reissued file swapped for its newest delivery.
-- uses: fct_trips, delivered_trips, newest_deliveries
FROM fct_trips ANTI JOIN newest_deliveries USING (source_file)
UNION ALL BY NAME
FROM delivered_trips SEMI JOIN newest_deliveries USING (source_file, issued_at, delivery_id)
