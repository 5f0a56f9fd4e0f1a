-- The number of rows after each stage of detection.
-- uses: detect_encounters
SELECT * FROM (VALUES
    (1, 'records', (SELECT count(*) FROM aircraft_reports)),
    (2, 'complete_records', (SELECT count(*) FROM scoped_points WHERE point_no = 0)),
    (3, 'points', (SELECT count(*) FROM scoped_points)),
    (4, 'distinct_points', (SELECT count(*) FROM chosen_points)),
    (5, 'complete_points', (SELECT count(alt + lat + lon + pos_time) FROM chosen_points)),
    (6, 'positions', (SELECT count(*) FROM scoped_positions)),
    (7, 'box_pairs', (SELECT count(*) FROM scoped_pairs)),
    (8, 'near_pairs', (SELECT count(*) FROM scoped_pairs WHERE distance < 1)),
    (9, 'encounters', (SELECT count(*) FROM detect_encounters))
) AS stages (stage_no, stage, row_count)
