-- The closest row and the row count of each pair in viewed_rows, which the user of this file supplies.
SELECT *, count(*) OVER (PARTITION BY icao, icao2) AS num_points
FROM viewed_rows whole_row
QUALIFY row_number() OVER (PARTITION BY icao, icao2 ORDER BY distance, pos_time, whole_row) = 1
