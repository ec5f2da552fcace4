-- The usage mart in calendar order.
-- uses: mart_usage_patterns
SELECT * EXCLUDE (mart_key) FROM mart_usage_patterns ORDER BY ALL
