-- The bike mix mart, segment by segment.
-- uses: mart_bike_mix
SELECT * EXCLUDE (mart_key) FROM mart_bike_mix ORDER BY member_casual NULLS LAST, rideable_type NULLS LAST
