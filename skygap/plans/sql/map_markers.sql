-- A marker for each aircraft of the opening view.
-- uses: pairs_near_point
SELECT false AS is_other, icao, icao2, callsign, reg, reg2, coalesce(nullif(callsign, ''), reg) AS title,
    lat AS latitude, lon AS longitude, trak AS rotation, 'blue' AS color,
    floor(distance * 1000 + 0.5)::BIGINT AS distance_m,
    strftime(epoch_ms(pos_time * 1000), '%-m/%-d/%y %H:%M:%S') AS time_text
FROM pairs_near_point
UNION ALL
SELECT true, icao2, icao, callsign2, reg2, reg, coalesce(nullif(callsign2, ''), reg2), lat2, lon2, trak2, 'red', NULL, NULL
FROM pairs_near_point
