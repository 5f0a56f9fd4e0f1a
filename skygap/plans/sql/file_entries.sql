-- The elements of each good file's list, as JSON.
-- uses: good_files
SELECT file_id, snapshot_ts, unnest(range(records))::INTEGER AS entry_no, unnest(json_extract(body, '$.acList[*]')) AS entry
FROM good_files
