-- Each directed pair's closest approach.
-- uses: pair_summary
SELECT * FROM pair_summary
