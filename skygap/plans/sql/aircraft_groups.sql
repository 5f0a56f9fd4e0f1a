-- The groups that chains of encounters link.
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([icao, icao2]) AS here, unnest([icao2, icao]) AS there
    FROM encounter_log WHERE '000000' NOT IN (icao, icao2)
), reached (icao, source) AS (
    SELECT here, here FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT there, source FROM reached JOIN links ON here = icao WHERE source < there
)
SELECT icao, min(source) AS group_icao, count(*) OVER (PARTITION BY group_icao) AS group_size FROM reached GROUP BY icao
