-- Both aircraft's positions within a minute of a pair's encounters.
-- uses: detect_encounters, clean_positions
WITH sides AS (
    SELECT least(icao, icao2) AS icao_a, greatest(icao, icao2) AS icao_b, unnest([icao, icao2]) AS address, pos_time AS met_at
    FROM detect_encounters
)
SELECT icao_a, icao_b, icao, pos_time, lat, lon, alt, bool_or(pos_time = met_at) AS in_encounter
FROM sides JOIN clean_positions ON icao = address AND pos_time BETWEEN met_at - 60 AND met_at + 60
GROUP BY ALL
