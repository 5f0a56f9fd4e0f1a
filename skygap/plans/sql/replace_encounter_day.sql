-- The log with the first day detected anew from all files.
-- uses: records_of_all_files as scoped_records, scoped_encounters
SELECT epoch_ms(pos_time * 1000)::DATE AS utc_day, * FROM encounter_log WHERE utc_day <> DATE '2017-01-01'
UNION ALL
SELECT epoch_ms(pos_time * 1000)::DATE AS utc_day, * EXCLUDE (scope) FROM scoped_encounters WHERE utc_day = DATE '2017-01-01'
