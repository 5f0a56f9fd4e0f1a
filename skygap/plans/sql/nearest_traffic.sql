-- Each aircraft's nearest neighbour of each day.
-- uses: simultaneous_pairs
WITH days AS (
    SELECT icao, epoch_ms(pos_time * 1000)::DATE AS utc_day, count(*) AS positions FROM compared_positions GROUP BY ALL
), nearest_ones AS (
    SELECT icao, epoch_ms(pos_time * 1000)::DATE AS utc_day, icao2 AS other_icao, pos_time,
        floor(distance * 1000 + 0.5)::BIGINT AS distance_m, alt_diff
    FROM simultaneous_pairs
    WHERE distance_m <= 20000
    QUALIFY row_number() OVER (PARTITION BY icao, utc_day ORDER BY distance_m, pos_time, icao2) = 1
)
SELECT * FROM days LEFT JOIN nearest_ones USING (icao, utc_day)
