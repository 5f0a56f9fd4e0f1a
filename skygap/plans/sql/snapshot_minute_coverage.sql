-- Every minute of the delivered days with the files named for it.
-- uses: snapshot_file_status
WITH days AS (
    SELECT DISTINCT date_trunc('day', timezone('UTC', snapshot_ts)) AS day_start
    FROM snapshot_file_status WHERE snapshot_ts IS NOT NULL
), expected AS (
    SELECT day_start + to_minutes(unnest(range(1440))) AS minute_start FROM days
), delivered AS (
    SELECT s.file_path, status, feed_id FROM snapshot_file_status s JOIN snapshot_files USING (file_id)
)
SELECT timezone('UTC', minute_start) AS snapshot_ts,
    strftime(minute_start, '%Y-%m-%d/%Y-%m-%d-%H%MZ.json') AS expected_path,
    count(status) AS files,
    count(*) FILTER (status = 'ok') AS ok_files,
    count(DISTINCT feed_id) FILTER (status = 'ok') AS ok_feeds,
    CASE WHEN files = 0 THEN 'missing' WHEN ok_files = 0 THEN 'broken' ELSE 'ok' END AS coverage
FROM expected LEFT JOIN delivered ON file_path = strftime(minute_start, '%Y-%m-%d/%Y-%m-%d-%H%MZ.json')
GROUP BY minute_start
