-- The angle and relative speed of each meeting.
-- uses: encounter_episodes
WITH closest AS (
    SELECT * FROM episode_rows
    WHERE isfinite(trak) AND isfinite(trak2) AND isfinite(spd) AND isfinite(spd2)
    QUALIFY row_number() OVER (PARTITION BY icao_a, icao_b, start_time ORDER BY distance, pos_time, trak, trak2, spd, spd2) = 1
)
SELECT icao_a, icao_b, start_time, round(180 - abs(abs(trak - trak2) % 360 - 180), 1) AS angle,
    round(sqrt(abs(spd * spd + spd2 * spd2 - 2 * spd * spd2 * cos(radians(trak - trak2)))), 1) AS relative_speed,
    CASE WHEN angle IS NULL THEN 'unknown' WHEN angle < 45 THEN 'same_direction' WHEN angle > 135 THEN 'head_on'
        ELSE 'crossing' END AS course
FROM encounter_episodes LEFT JOIN closest USING (icao_a, icao_b, start_time)
