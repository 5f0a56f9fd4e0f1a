-- The pairs that meet once gaps are filled.
-- uses: filled_positions as compared_positions, pairs_within_five_km
SELECT least(icao, icao2) AS icao_a, greatest(icao, icao2) AS icao_b, count(*) AS seconds,
    count(*) FILTER (NOT added) AS reported_seconds, min(pos_time) AS first_time, max(pos_time) AS last_time,
    floor(min(distance) * 1000 + 0.5)::BIGINT AS min_distance_m
FROM pairs_within_five_km
WHERE distance < 1 AND alt_diff < 1000
GROUP BY ALL
