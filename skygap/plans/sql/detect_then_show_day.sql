-- The closest pairs around the map's centre on the first day, after that day's run.
-- uses: rows_after_daily_run as viewed_rows, closest_per_pair
SELECT * FROM closest_per_pair ORDER BY distance, icao, icao2 LIMIT 10000
