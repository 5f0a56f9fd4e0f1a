-- One point per scope, address and second.
-- uses: record_points as scoped_points
SELECT scope, icao, reg, callsign, alt, lat, lon, pos_time, trak, spd, origin, destination, ac_type
FROM scoped_points
QUALIFY row_number() OVER (
    PARTITION BY scope, icao, pos_time
    ORDER BY point_no, reg, callsign, alt, lat, lon, trak, spd, origin, destination, ac_type
) = 1
