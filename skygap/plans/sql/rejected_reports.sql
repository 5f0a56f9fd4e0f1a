-- The records that lack a required field.
SELECT snapshot_ts, icao, reg, callsign,
    concat_ws(',',
        CASE WHEN icao IS NULL THEN 'icao' END,
        CASE WHEN reg IS NULL THEN 'reg' END,
        CASE WHEN alt IS NULL THEN 'alt' END,
        CASE WHEN lat IS NULL OR isnan(lat) THEN 'lat' END,
        CASE WHEN lon IS NULL OR isnan(lon) THEN 'lon' END,
        CASE WHEN pos_time_ms IS NULL THEN 'pos_time_ms' END,
        CASE WHEN trail IS NULL THEN 'trail' END) AS lacking
FROM aircraft_reports
WHERE lacking <> ''
