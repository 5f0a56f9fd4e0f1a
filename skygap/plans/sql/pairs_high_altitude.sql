-- All pairs above 18,000 feet.
-- uses: rows_at_flight_level as viewed_rows, closest_per_pair
SELECT * FROM closest_per_pair ORDER BY distance
