-- Each address's flights.
-- uses: marked_positions
WITH numbered AS (
    SELECT *, count(*) FILTER (pos_time - prev_time > 600) OVER (PARTITION BY icao ORDER BY pos_time) AS leg
    FROM marked_positions
)
SELECT icao, min(pos_time) AS start_time, max(pos_time) AS end_time, count(*) AS positions, max(alt) AS max_alt,
    coalesce(sum(jump_km) FILTER (pos_time - prev_time <= 600), 0) AS path_km,
    count(*) FILTER (is_involved) AS encounter_seconds
FROM numbered
GROUP BY icao, leg
