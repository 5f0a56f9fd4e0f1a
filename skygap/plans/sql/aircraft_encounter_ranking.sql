-- All addresses ranked by their number of partners.
WITH sides AS (
    SELECT icao, reg, icao2 AS partner, pos_time, distance FROM encounter_log
    UNION ALL
    SELECT icao2, reg2, icao, pos_time, distance FROM encounter_log
)
SELECT icao, first(sides.reg ORDER BY pos_time DESC, sides.reg) AS reg, count(DISTINCT partner) AS partners,
    count(DISTINCT pos_time) AS seconds, min(distance) AS min_distance, rank() OVER (ORDER BY partners DESC) AS place
FROM sides
GROUP BY icao
