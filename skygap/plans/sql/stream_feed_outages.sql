-- The gaps between the minutes that each feed covered in time.
-- uses: good_files
WITH covered AS (
    SELECT feed_id, epoch(snapshot_ts) AS this_one, lag(epoch(snapshot_ts)) OVER (PARTITION BY feed_id ORDER BY snapshot_ts) AS last_one
    FROM good_files
    WHERE abs(epoch_us(arrived_at) - epoch_us(snapshot_ts)) <= 600000000
)
SELECT feed_id, to_timestamp(last_one + 60) AS outage_start, to_timestamp(this_one) AS outage_end,
    ((this_one - last_one) / 60 - 1)::BIGINT AS minutes_lost
FROM covered
WHERE this_one - last_one > 60
