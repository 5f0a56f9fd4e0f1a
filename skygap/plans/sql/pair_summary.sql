-- Each directed pair's closest approach.
-- uses: whole_log as viewed_rows, closest_per_pair
SELECT * FROM closest_per_pair
