-- The airport nearest to each pair's closest approach.
-- uses: pair_summary
WITH chosen AS (
    SELECT icao, icao2, min({
        'airport_m': floor(2 * 6372.8 * asin(sqrt(least(1, pow(sin(radians(a.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lon - p.lon) / 2), 2)))) * 1000 + 0.5)::BIGINT,
        'airport_id': airport_id
    }) AS best
    FROM pair_summary p JOIN airports a ON greatest(abs(p.lat), abs(a.lat)) <= 90 AND greatest(abs(p.lon), abs(a.lon)) <= 180
    WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL
    GROUP BY icao, icao2
)
SELECT icao, icao2, a.airport_id, code, best.airport_m, alt - elevation AS height
FROM pair_summary LEFT JOIN chosen USING (icao, icao2) LEFT JOIN airports a ON a.airport_id = best.airport_id
