-- The encounters that late records add, remove or change.
-- uses: reports_before_and_after as scoped_records, scoped_encounters
WITH earlier AS (
    SELECT * EXCLUDE (scope) FROM scoped_encounters WHERE scope = 'before'
), later AS (
    SELECT * EXCLUDE (scope) FROM scoped_encounters WHERE scope = 'after'
)
SELECT icao, icao2, pos_time,
    CASE WHEN gone.distance IS NULL THEN 'added' WHEN come.distance IS NULL THEN 'removed' ELSE 'changed' END AS outcome,
    gone.distance AS old_distance, come.distance AS new_distance
FROM (FROM earlier EXCEPT FROM later) gone FULL JOIN (FROM later EXCEPT FROM earlier) come USING (icao, icao2, pos_time)
