-- Raw trips per audited month, and raw stations.
SELECT 'trips' AS raw_table, source_month, count() AS row_count
FROM raw_trips
WHERE source_month IN ('202412', '202501', '202503')
GROUP BY source_month
UNION ALL
SELECT 'stations', NULL, count() FROM raw_stations
