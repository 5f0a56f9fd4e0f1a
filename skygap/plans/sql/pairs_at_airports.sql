-- The near pairs with each airport that dismisses them.
-- uses: proximity_pairs
SELECT icao, icao2, pos_time, airport_id, code, alt - elevation AS height, distance
FROM proximity_pairs p JOIN airports a ON abs(p.lat - a.lat) <= 0.1 AND abs(p.lon - a.lon) <= 0.1
WHERE distance < 1 AND height <= 2000
