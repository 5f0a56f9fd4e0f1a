-- Every row that has the looked-up term.
SELECT * FROM encounter_log WHERE 'Q1-KESA' IN (icao, icao2, callsign, callsign2, reg, reg2)
