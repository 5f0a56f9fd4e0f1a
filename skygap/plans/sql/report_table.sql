-- The table under the map.
-- uses: pairs_near_point_all_days
SELECT icao, icao2, callsign, reg, alt, ac_type, callsign2, reg2, alt2, ac_type2,
    printf('%.4f, %.4f', lat, lon) AS position_text, floor(distance * 1000 + 0.5)::BIGINT AS distance_m, alt_diff,
    strftime(epoch_ms(pos_time * 1000), '%-m/%-d/%y %H:%M:%S') AS time_text, num_points,
    'https://registry.example/aircraft?icao24=' || reg AS link,
    'https://registry.example/aircraft?icao24=' || icao2 AS link2,
    count(*) OVER () AS pairs_found
FROM pairs_near_point_all_days
