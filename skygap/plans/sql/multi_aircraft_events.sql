-- The groups of three or more that encounters of one second link.
-- uses: unordered_log
WITH RECURSIVE links AS (
    SELECT pos_time, icao_a, icao_b, distance, unnest([icao, icao2]) AS here, unnest([icao2, icao]) AS there
    FROM unordered_log WHERE '000000' NOT IN (icao, icao2)
), reached (pos_time, here, source) AS (
    SELECT pos_time, here, here FROM links
    UNION
    SELECT pos_time, there, source FROM reached JOIN links USING (pos_time, here)
), grouped AS (
    SELECT pos_time, here, min(source) AS first_icao FROM reached GROUP BY ALL
)
SELECT pos_time, first_icao, list_sort(list(DISTINCT here)) AS members, count(DISTINCT here) AS aircraft,
    count(DISTINCT (icao_a, icao_b)) AS links, min(distance) AS min_distance
FROM grouped JOIN links USING (pos_time, here)
GROUP BY pos_time, first_icao
HAVING aircraft >= 3
