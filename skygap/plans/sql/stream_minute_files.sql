-- The encounters within each good file.
-- uses: records_per_file as scoped_records, scoped_encounters
SELECT scope AS file_id, * EXCLUDE (scope) FROM scoped_encounters
