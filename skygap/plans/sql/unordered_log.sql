-- The log with each row's unordered pair and day.
SELECT least(icao, icao2) AS icao_a, greatest(icao, icao2) AS icao_b, epoch_ms(pos_time * 1000)::DATE AS utc_day, *
FROM encounter_log
