-- The newest delivery of each source file.
SELECT source_file, issued_at, delivery_id
FROM trip_reissues
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY issued_at DESC, delivery_id DESC) = 1
