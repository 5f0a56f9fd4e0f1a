-- Every row of the log.
SELECT * FROM encounter_log
