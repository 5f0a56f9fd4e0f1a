-- The pairs within the degree box.
-- uses: all_reports as scoped_records, scoped_pairs
SELECT * EXCLUDE (scope) FROM scoped_pairs
