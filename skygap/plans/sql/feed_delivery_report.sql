-- How completely and punctually each feed delivered each day.
-- uses: snapshot_file_status
SELECT feed_id,
    coalesce(
        try_cast(regexp_extract(file_path, '^(\d{4}-\d\d?-\d\d?)(/|$)', 1) AS DATE), timezone('UTC', arrived_at)::DATE
    ) AS utc_day,
    count(*) AS files,
    count(*) FILTER (status <> 'ok') AS broken_files,
    count(*) FILTER (epoch_us(arrived_at) - epoch_us(snapshot_ts) > 600000000) AS late_files,
    count(DISTINCT snapshot_ts) AS minutes_sent,
    minutes_sent - count(DISTINCT snapshot_ts) FILTER (status = 'ok') AS minutes_lost,
    max(epoch_us(arrived_at) - epoch_us(snapshot_ts)) / 1e6 AS max_delay_s
FROM snapshot_files JOIN snapshot_file_status USING (file_id, file_path)
GROUP BY feed_id, utc_day
