-- The closest pairs around the map's centre.
-- uses: rows_near_centre as viewed_rows, closest_per_pair
SELECT * FROM closest_per_pair ORDER BY distance, icao, icao2 LIMIT 10000
