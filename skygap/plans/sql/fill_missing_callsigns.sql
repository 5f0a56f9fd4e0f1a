-- A title for both aircraft of each encounter.
-- uses: detect_encounters, clean_positions
WITH heard AS (
    SELECT icao, pos_time, callsign FROM clean_positions WHERE callsign <> ''
)
SELECT e.icao, e.icao2, e.pos_time,
    CASE WHEN e.pos_time - a.pos_time <= 600 THEN a.callsign ELSE e.reg END AS title,
    CASE WHEN e.pos_time - a.pos_time <= 600 THEN e.pos_time - a.pos_time END AS title_age,
    CASE WHEN e.pos_time - b.pos_time <= 600 THEN b.callsign ELSE e.reg2 END AS title2,
    CASE WHEN e.pos_time - b.pos_time <= 600 THEN e.pos_time - b.pos_time END AS title_age2
FROM detect_encounters e
ASOF LEFT JOIN heard a ON a.icao = e.icao AND a.pos_time <= e.pos_time
ASOF LEFT JOIN heard b ON b.icao = e.icao2 AND b.pos_time <= e.pos_time
