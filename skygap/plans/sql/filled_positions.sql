-- Reported positions, and those added in short gaps.
-- uses: positions_on_globe
WITH steps AS (
    SELECT p AS here, lead(p) OVER (PARTITION BY icao ORDER BY pos_time) AS there FROM positions_on_globe p
), gaps AS (
    SELECT *, there.pos_time - here.pos_time AS span, unnest(range(1, there.pos_time - here.pos_time)) AS passed
    FROM steps
    WHERE there.pos_time - here.pos_time <= 30 AND abs(there.lat - here.lat) <= 1 AND abs(there.lon - here.lon) <= 1
)
SELECT icao, pos_time, lat, lon, alt, added FROM positions_on_globe
UNION ALL
SELECT here.icao, here.pos_time + passed,
    here.lat + (there.lat - here.lat) * passed / span,
    here.lon + (there.lon - here.lon) * passed / span,
    floor(here.alt + (there.alt::DOUBLE - here.alt) * passed / span)::BIGINT, true
FROM gaps
