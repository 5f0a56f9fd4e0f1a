-- The share of each cell's positions that were in an encounter.
-- uses: marked_positions
SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, alt > 18000 AS high, count(*) AS positions,
    count(DISTINCT icao) AS aircraft, count(*) FILTER (is_involved) AS involved, involved / positions AS rate
FROM marked_positions
GROUP BY cell_lat, cell_lon, high
