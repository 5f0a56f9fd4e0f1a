-- The deliveries that can be processed.
-- uses: snapshot_file_status
SELECT f.* REPLACE (CASE WHEN json_valid(body) THEN body END AS body),
    snapshot_ts, records, timezone('UTC', snapshot_ts)::DATE AS run_day
FROM snapshot_files f JOIN snapshot_file_status USING (file_id)
WHERE status = 'ok'
