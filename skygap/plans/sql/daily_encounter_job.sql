-- The encounters within each good file of the first day.
-- uses: stream_minute_files
SELECT e.* EXCLUDE (file_id) FROM stream_minute_files e JOIN good_files USING (file_id) WHERE run_day = DATE '2017-01-01'
