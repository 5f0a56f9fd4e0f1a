-- The first day's encounters, the morning's from the first start and the others from the second.
-- uses: stream_minute_files
SELECT file_id, CASE WHEN hour(timezone('UTC', snapshot_ts)) < 12 THEN 1 ELSE 2 END AS attempt, e.* EXCLUDE (file_id)
FROM stream_minute_files e JOIN good_files USING (file_id)
WHERE run_day = DATE '2017-01-01'
