-- The log rows of the pairs whose markers were clicked.
WITH asked AS (
    SELECT CASE WHEN is_other THEN r.icao2 ELSE r.icao END AS icao, CASE WHEN is_other THEN r.icao ELSE r.icao2 END AS icao2,
        count(DISTINCT request_id) AS requests
    FROM map_requests r
    WHERE kind = 'history'
    GROUP BY 1, 2
)
SELECT icao, icao2, requests, pos_time, lat, lon, alt, lat2, lon2, alt2, distance
FROM encounter_log JOIN asked USING (icao, icao2)
