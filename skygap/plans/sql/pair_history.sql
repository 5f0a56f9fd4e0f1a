-- Every row of the traced pair.
SELECT * FROM encounter_log WHERE icao = 'F00A01' AND icao2 = 'F00A02' ORDER BY pos_time
