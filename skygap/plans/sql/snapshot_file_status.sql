-- Each delivery's minute, status and number of records.
WITH named AS (
    SELECT *,
        CASE WHEN regexp_full_match(file_path, '\d{4}-\d\d-\d\d/\d{4}-\d\d-\d\d-([01]\d|2[0-3])[0-5]\dZ\.json')
                AND file_path[1:10] = file_path[12:21]
            THEN timezone('UTC', try_strptime(file_path[12:26], '%Y-%m-%d-%H%M'))
        END AS snapshot_ts,
        CASE WHEN json_valid(body) THEN body END AS document
    FROM snapshot_files
)
SELECT file_id, file_path, snapshot_ts,
    CASE
        WHEN snapshot_ts IS NULL THEN 'bad_name'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN json_type(document, '$.acList') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN json_array_length(document, '$.acList')::BIGINT END AS records
FROM named
