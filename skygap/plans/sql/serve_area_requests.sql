-- The number of pairs, and the closest one, that each area request sees.
WITH asked AS (
    SELECT DISTINCT request_id, lat, lon,
        CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d?-\d\d?') THEN epoch(try_cast(day_text AS DATE)) END AS day_start,
        CASE WHEN day_text = 'all' THEN 0 ELSE day_start END AS first_time,
        CASE WHEN day_text = 'all' THEN epoch(now()) ELSE day_start + 86399 END AS last_time,
        coalesce(isfinite(lat) AND isfinite(lon) AND first_time IS NOT NULL, false) AS is_valid
    FROM map_requests
    WHERE kind = 'area'
), seen AS (
    SELECT request_id, count(DISTINCT (icao, icao2)) AS pairs, min({'distance': distance, 'icao': icao, 'icao2': icao2}) AS closest
    FROM asked r JOIN encounter_log e
        ON e.lat BETWEEN r.lat - 1 AND r.lat + 1 AND e.lon BETWEEN r.lon - 1 AND r.lon + 1
        AND pos_time BETWEEN first_time AND last_time
    WHERE is_valid
    GROUP BY request_id
)
SELECT request_id, is_valid, CASE WHEN is_valid THEN least(coalesce(pairs, 0), 10000) END AS pairs_found,
    closest.icao, closest.icao2, closest.distance
FROM asked LEFT JOIN seen USING (request_id)
