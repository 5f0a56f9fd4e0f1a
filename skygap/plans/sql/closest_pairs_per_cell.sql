-- The ten closest pairs of each cell and day.
-- uses: unordered_log
WITH cell_pairs AS (
    SELECT utc_day, floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon, icao, icao2,
        min(distance) AS min_distance, count(*) AS num_points
    FROM unordered_log
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
)
SELECT utc_day, cell_lat, cell_lon,
    (row_number() OVER (PARTITION BY utc_day, cell_lat, cell_lon ORDER BY min_distance, icao, icao2))::INTEGER AS place,
    icao, icao2, min_distance, num_points
FROM cell_pairs
QUALIFY place <= 10
