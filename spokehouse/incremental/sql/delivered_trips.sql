-- The fact rows of each delivery. Columns that begin with "source_" pass through the fact unchanged.
WITH raw_trips AS (
    SELECT * RENAME (issued_at AS source_issue, delivery_id AS source_delivery) FROM trip_reissues
)
SELECT * RENAME (source_issue AS issued_at, source_delivery AS delivery_id) FROM <fct_trips>
