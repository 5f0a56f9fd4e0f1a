-- The encounters that are probably artefacts of the feed, with the reasons.
-- uses: detect_encounters, position_jumps
SELECT icao, icao2, pos_time, distance,
    '000000' IN (icao, icao2) AS shared_address,
    reg = reg2 AND reg <> '' AS same_registration,
    EXISTS (FROM position_jumps j WHERE j.pos_time = e.pos_time AND j.icao IN (e.icao, e.icao2)) AS after_jump
FROM detect_encounters e
WHERE shared_address OR same_registration
    OR (icao, pos_time) IN (SELECT (icao, pos_time) FROM position_jumps)
    OR (icao2, pos_time) IN (SELECT (icao, pos_time) FROM position_jumps)
