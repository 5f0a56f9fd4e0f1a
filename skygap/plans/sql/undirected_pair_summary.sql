-- Each two aircraft once.
-- uses: unordered_log
SELECT icao_a, icao_b, count(*) AS num_points, count(DISTINCT pos_time) AS seconds, count(DISTINCT utc_day) AS days_met,
    count(DISTINCT (icao, icao2))::INTEGER AS directions, min(distance) AS min_distance,
    first(pos_time ORDER BY distance, pos_time) AS closest_time
FROM unordered_log
GROUP BY icao_a, icao_b
