-- The closest pairs of the whole log.
-- uses: pair_summary
SELECT * FROM pair_summary ORDER BY distance, icao, icao2 LIMIT 10000
