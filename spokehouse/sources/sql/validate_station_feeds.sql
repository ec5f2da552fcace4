-- The first defect of each station document, if it has any.
WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS document FROM station_feeds
), judged AS (
    SELECT *, CASE
        WHEN document ISNULL THEN 'invalid_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'root_not_object'
        WHEN json_type(document, '$.data.stations') IS DISTINCT FROM 'ARRAY' THEN 'no_station_list'
        WHEN NOT list_has_all(['OBJECT'], json_type(document, '$.data.stations[*]')) THEN 'station_not_object'
        WHEN coalesce(json_type(document, '$.last_updated'), 'NULL') = 'NULL' THEN 'ok'
        WHEN json_type(document, '$.last_updated') LIKE '%BIGINT'
            AND TRY_CAST(document ->> '$.last_updated' AS BIGINT) NOTNULL THEN 'ok'
        ELSE 'bad_last_updated'
    END AS status
    FROM parsed
)
SELECT feed_id, system_id, status,
    if(status = 'ok', json_array_length(document, '$.data.stations')::BIGINT, NULL) AS station_count,
    if(status = 'ok', TRY_CAST(document ->> '$.last_updated' AS BIGINT), NULL) AS last_updated
FROM judged
