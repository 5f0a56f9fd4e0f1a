-- The first day's rows around the map's centre, once that day's run has been appended to the log.
-- uses: daily_encounter_job
SELECT * FROM (FROM encounter_log UNION ALL FROM daily_encounter_job)
WHERE lat BETWEEN 37.323::DOUBLE - 1 AND 37.323::DOUBLE + 1 AND lon BETWEEN -122.0527::DOUBLE - 1 AND -122.0527::DOUBLE + 1
    AND epoch_ms(pos_time * 1000)::DATE = DATE '2017-01-01'
