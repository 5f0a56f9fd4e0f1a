-- The positions on the globe, each with the step from its address's position before.
-- uses: positions_on_globe
SELECT icao, pos_time, lat, lon, alt, earlier.pos_time AS prev_time, abs(alt - earlier.alt) AS jump_ft,
    2 * 6372.8 * asin(sqrt(pow(sin(radians(lat - earlier.lat) / 2), 2)
        + cos(radians(earlier.lat)) * cos(radians(lat)) * pow(sin(radians(lon - earlier.lon) / 2), 2))) AS jump_km
FROM (SELECT *, lag(p) OVER (PARTITION BY icao ORDER BY pos_time) AS earlier FROM positions_on_globe p)
