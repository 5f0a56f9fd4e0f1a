-- The encounters among all timely points.
-- uses: timely_points as scoped_points, scoped_encounters
SELECT * EXCLUDE (scope) FROM scoped_encounters
