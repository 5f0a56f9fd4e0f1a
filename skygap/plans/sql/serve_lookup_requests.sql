-- The rows that each lookup matches, exactly and loosely.
WITH asked AS (
    SELECT DISTINCT request_id, term FROM map_requests WHERE kind = 'lookup'
), identifiers AS (
    SELECT row_no, pos_time, distance, unnest([icao, icao2, callsign, callsign2, reg, reg2]) AS identifier
    FROM (SELECT row_number() OVER () AS row_no, * FROM encounter_log)
)
SELECT request_id, count(DISTINCT row_no) FILTER (term = identifier) AS exact_rows,
    max(pos_time) FILTER (term = identifier) AS last_time, min(distance) FILTER (term = identifier) AS min_distance,
    count(DISTINCT row_no) AS loose_rows
FROM asked LEFT JOIN identifiers
    ON translate(trim(term, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    = translate(trim(identifier, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY request_id
