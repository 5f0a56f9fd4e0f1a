-- One row per pair and second of the log.
SELECT epoch_ms(pos_time * 1000)::DATE AS utc_day, *, count(*) OVER (PARTITION BY icao, icao2, pos_time) AS copies
FROM encounter_log whole_row
QUALIFY row_number() OVER (PARTITION BY icao, icao2, pos_time ORDER BY distance, whole_row) = 1
