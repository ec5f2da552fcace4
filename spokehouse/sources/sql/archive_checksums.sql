-- Each archive's digest, its first identical copy, and whether its name is used for other content.
SELECT *, nullif(min(archive_id) OVER (PARTITION BY sha256), archive_id) AS duplicate_of,
    count(DISTINCT sha256) OVER (PARTITION BY source_file) > 1 AS name_conflict
FROM (SELECT archive_id, source_file, octet_length(content) AS byte_count, sha256(content) AS sha256 FROM trip_archives)
