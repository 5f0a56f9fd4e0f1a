-- One row per meeting.
-- uses: episode_rows
SELECT icao_a, icao_b, start_time, max(pos_time) AS end_time, count(DISTINCT pos_time) AS seconds,
    min(distance) AS min_distance, min(alt_diff) AS min_alt_diff, first(pos_time ORDER BY distance, pos_time) AS closest_time
FROM episode_rows
GROUP BY icao_a, icao_b, start_time
