-- Each address's newest record.
SELECT icao, pos_time_ms, lat, lon, alt, reg, callsign, min(pos_time_ms) OVER (PARTITION BY icao) AS first_time_ms
FROM aircraft_reports
WHERE icao IS NOT NULL AND pos_time_ms IS NOT NULL AND isfinite(lat) AND isfinite(lon)
QUALIFY row_number() OVER (PARTITION BY icao ORDER BY pos_time_ms DESC, lat, lon, alt, reg, callsign) = 1
