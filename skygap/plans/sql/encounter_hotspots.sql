-- The dense cells with the hotspot that each belongs to.
-- uses: unordered_log
WITH RECURSIVE dense AS (
    SELECT floor(lat * 8)::INTEGER AS cell_y, floor(lon * 8)::INTEGER AS cell_x, count(DISTINCT (icao_a, icao_b)) AS pairs
    FROM unordered_log
    WHERE abs(lat) <= 90 AND lon >= -180 AND lon < 180
    GROUP BY cell_y, cell_x
    HAVING pairs >= 3
), touching AS (
    SELECT [a.cell_y, a.cell_x] AS here, [b.cell_y, b.cell_x] AS there
    FROM dense a JOIN dense b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) IN (0, 1, 2879)
), reached (here, source) AS (
    SELECT here, here FROM touching
    UNION
    SELECT there, source FROM reached JOIN touching USING (here)
)
SELECT cell_y, cell_x, pairs, min(source)[1] AS hotspot_y, min(source)[2] AS hotspot_x, count(*) AS hotspot_cells
FROM dense JOIN reached ON here = [cell_y, cell_x]
GROUP BY cell_y, cell_x, pairs
