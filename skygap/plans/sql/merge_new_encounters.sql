-- Each pair and second once, from the latest file that has it or else from the log.
-- uses: stream_minute_files, compact_encounter_log
SELECT * EXCLUDE (arrived_at)
FROM (
    SELECT arrived_at, e.* FROM stream_minute_files e JOIN good_files USING (file_id)
    UNION ALL
    SELECT NULL, NULL, * EXCLUDE (utc_day, copies) FROM compact_encounter_log
)
QUALIFY row_number() OVER (PARTITION BY icao, icao2, pos_time ORDER BY arrived_at DESC NULLS LAST, file_id DESC) = 1
