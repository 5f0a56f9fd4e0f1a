-- Pairs on course to come within 1 km in the next minute.
-- uses: positions_on_globe
WITH moving AS (
    SELECT *, spd * 1.852 / 3600 * sin(radians(trak)) AS east, spd * 1.852 / 3600 * cos(radians(trak)) AS north
    FROM positions_on_globe WHERE isfinite(trak) AND isfinite(spd)
), offsets AS (
    SELECT a.icao AS icao_a, b.icao AS icao_b, a.pos_time, b.east - a.east AS vx, b.north - a.north AS vy,
        111.2 * (b.lat - a.lat) AS y,
        111.2 * cos(radians((a.lat + b.lat) / 2)) * CASE
            WHEN b.lon - a.lon > 180 THEN b.lon - a.lon - 360
            WHEN b.lon - a.lon < -180 THEN b.lon - a.lon + 360
            ELSE b.lon - a.lon
        END AS x
    FROM moving a JOIN moving b ON a.pos_time = b.pos_time AND a.icao < b.icao AND abs(a.alt - b.alt) < 1000
)
SELECT icao_a, icao_b, pos_time, sqrt(x * x + y * y) AS gap_km,
    -(x * vx + y * vy) / nullif(vx * vx + vy * vy, 0) AS seconds_to_go,
    sqrt(pow(x + vx * seconds_to_go, 2) + pow(y + vy * seconds_to_go, 2)) AS miss_km
FROM offsets
WHERE gap_km BETWEEN 1 AND 20 AND seconds_to_go > 0 AND seconds_to_go <= 60 AND miss_km < 1
