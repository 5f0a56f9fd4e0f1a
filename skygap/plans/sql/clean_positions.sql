-- One airborne position per address and second.
-- uses: all_reports as scoped_records, scoped_positions
SELECT * EXCLUDE (scope) FROM scoped_positions
