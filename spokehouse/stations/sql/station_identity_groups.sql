-- Trip stations that chains of shared names tie together.
-- uses: station_sightings
WITH RECURSIVE aliases AS (
    SELECT DISTINCT historical_station_id AS id, nullif(normalized_name, '') AS name FROM station_sightings
), reached AS (
    SELECT id AS origin, id FROM aliases
    UNION
    SELECT origin, other.id FROM reached JOIN aliases USING (id) JOIN aliases AS other USING (name)
)
SELECT origin AS historical_station_id, min(id) AS group_id, count(DISTINCT id) AS group_size,
    count(DISTINCT name) AS group_name_count
FROM reached JOIN aliases USING (id)
GROUP BY origin
