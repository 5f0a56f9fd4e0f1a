-- One typed row per record of the good files.
-- uses: file_entries
SELECT file_id, entry_no, snapshot_ts,
    entry ->> 'Icao' AS icao, entry ->> 'Reg' AS reg, entry ->> 'Call' AS callsign,
    try_cast(json_extract(entry, 'Cos') AS DOUBLE[]) AS trail,
    try_cast(json_extract(entry, 'Alt')::VARCHAR AS BIGINT) AS alt,
    try_cast(json_extract(entry, 'Lat')::VARCHAR AS DOUBLE) AS lat,
    try_cast(json_extract(entry, 'Long')::VARCHAR AS DOUBLE) AS lon,
    try_cast(json_extract(entry, 'PosTime')::VARCHAR AS BIGINT) AS pos_time_ms,
    try_cast(json_extract(entry, 'Trak')::VARCHAR AS DOUBLE) AS trak,
    try_cast(json_extract(entry, 'Spd')::VARCHAR AS DOUBLE) AS spd,
    entry ->> 'From' AS origin, entry ->> 'To' AS destination, entry ->> 'Type' AS ac_type
FROM file_entries
