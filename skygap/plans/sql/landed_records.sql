-- The records of each feed's last good delivery under each name.
-- uses: snapshot_records
WITH last_files AS (
    SELECT file_id, run_day FROM good_files
    QUALIFY row_number() OVER (PARTITION BY feed_id, file_path ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT run_day AS scope, * FROM snapshot_records JOIN last_files USING (file_id)
