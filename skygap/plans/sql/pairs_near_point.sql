-- The closest pairs of the opening view.
-- uses: rows_of_opening_view as viewed_rows, closest_per_pair
SELECT * FROM closest_per_pair ORDER BY distance, icao, icao2 LIMIT 10000
