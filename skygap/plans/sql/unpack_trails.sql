-- One row per trail point.
-- uses: all_reports as scoped_records, record_points
SELECT snapshot_ts, point_no, icao, reg, callsign, alt, lat, lon, pos_time, trak, spd, origin, destination, ac_type
FROM record_points
