-- The records of the good files, each file a scope of its own.
-- uses: snapshot_records
SELECT file_id AS scope, * FROM snapshot_records
