-- The steps that no aircraft could have flown.
-- uses: track_steps
SELECT icao, pos_time, prev_time, jump_km, jump_ft
FROM track_steps
WHERE jump_km > pos_time - prev_time + 1 OR jump_ft > 300 * (pos_time - prev_time + 1)
