-- One row per meeting.
-- uses: encounter_episodes
SELECT icao_a, icao_b, start_time, end_time, seconds, min_distance FROM encounter_episodes
