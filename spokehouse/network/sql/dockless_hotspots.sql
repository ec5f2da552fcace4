-- Connected areas of cells with at least five dockless starts or ends.
-- uses: located_ends
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 1000)::BIGINT AS y, floor(longitude * 1000)::BIGINT AS x, count() AS points,
        sum(latitude) AS north, sum(longitude) AS east
    FROM located_ends
    WHERE station_key = 'unknown'
    GROUP BY ALL
    HAVING points >= 5
), reached AS (
    SELECT [y, x] AS origin, y, x FROM dense
    UNION
    SELECT origin, dense.y, dense.x
    FROM reached JOIN dense ON dense.x BETWEEN reached.x - 1 AND reached.x + 1 AND abs(dense.y - reached.y) <= 1
)
SELECT area[1] AS cell_row, area[2] AS cell_column, count() AS cell_count, sum(points)::BIGINT AS point_count,
    sum(north) / sum(points) AS latitude, sum(east) / sum(points) AS longitude
FROM dense JOIN (SELECT y, x, min(origin) AS area FROM reached GROUP BY ALL) USING (y, x)
GROUP BY area
