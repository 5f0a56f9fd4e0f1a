-- The encounters across all landed records.
-- uses: all_reports as scoped_records, scoped_encounters
SELECT * EXCLUDE (scope) FROM scoped_encounters
