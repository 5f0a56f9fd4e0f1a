-- The airport list after merging each code's last valid line.
WITH documents AS (
    SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END AS document FROM airport_lines
), winners AS (
    SELECT document ->> 'code' AS code, document ->> 'name' AS airport_name,
        try_cast(json_extract(document, 'lat')::VARCHAR AS DOUBLE) AS lat,
        try_cast(json_extract(document, 'lon')::VARCHAR AS DOUBLE) AS lon,
        CASE WHEN json_type(document, 'elevation') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> 'elevation' AS BIGINT) END AS elevation
    FROM documents
    WHERE json_type(document, 'code') = 'VARCHAR' AND code <> '' AND abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY line_no DESC) = 1
)
SELECT airport_id, code, airport_name, lat, lon, elevation, 'kept' AS outcome FROM airports ANTI JOIN winners USING (code)
UNION ALL
SELECT airport_id, winners.*, 'updated' FROM airports JOIN winners USING (code)
UNION ALL
SELECT NULL, *, 'inserted' FROM winners ANTI JOIN airports USING (code)
