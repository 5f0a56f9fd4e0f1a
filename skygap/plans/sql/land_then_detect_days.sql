-- The encounters across each day's landed records.
-- uses: landed_records as scoped_records, scoped_encounters
SELECT scope AS run_day, * EXCLUDE (scope) FROM scoped_encounters
