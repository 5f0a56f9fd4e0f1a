-- The records of the good files, in one scope.
-- uses: snapshot_records
SELECT 0 AS scope, * FROM snapshot_records
