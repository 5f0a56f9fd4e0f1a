-- Every two aircraft of one second, in both orders, that are less than a degree of latitude apart.
-- uses: positions_on_globe as compared_positions
SELECT a.icao, b.icao AS icao2, a.pos_time, a.lat, a.lon, b.lat AS lat2, b.lon AS lon2, a.alt,
    abs(a.alt - b.alt) AS alt_diff, a.added OR b.added AS added,
    2 * 6372.8 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
FROM compared_positions a JOIN compared_positions b ON a.pos_time = b.pos_time
WHERE a.icao <> b.icao AND abs(a.lat - b.lat) < 1
