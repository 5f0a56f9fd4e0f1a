-- Two positions of one scope and second within the degree box.
-- uses: scoped_positions
SELECT a.*,
    b.icao AS icao2, b.reg AS reg2, b.callsign AS callsign2, b.alt AS alt2, b.lat AS lat2, b.lon AS lon2,
    b.pos_time AS pos_time2, b.trak AS trak2, b.spd AS spd2, b.origin AS origin2, b.destination AS destination2,
    b.ac_type AS ac_type2, abs(a.alt - b.alt) AS alt_diff,
    2 * 6372.8 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))) AS distance
FROM scoped_positions a JOIN scoped_positions b ON a.scope = b.scope AND a.pos_time = b.pos_time
WHERE a.icao <> b.icao AND a.lat < b.lat AND abs(a.lat - b.lat) <= 0.01 AND abs(a.lon - b.lon) <= 0.01
    AND abs(a.alt - b.alt) < 1000
