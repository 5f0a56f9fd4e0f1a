-- The positions on the globe with the one before, and whether each is in an encounter.
-- uses: detect_encounters, track_steps
SELECT *, (icao, pos_time) IN (
    SELECT (icao, pos_time) FROM detect_encounters UNION SELECT (icao2, pos_time) FROM detect_encounters
) AS is_involved
FROM track_steps
