-- The positions whose coordinates are in range.
-- uses: clean_positions
SELECT *, false AS added FROM clean_positions WHERE abs(lat) <= 90 AND abs(lon) <= 180
