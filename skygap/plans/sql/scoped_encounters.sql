-- The pairs under 1 km whose first aircraft is at no airport.
-- uses: scoped_pairs
SELECT p.* FROM scoped_pairs p
ANTI JOIN airports a ON abs(p.lat - a.lat) <= 0.1 AND abs(p.lon - a.lon) <= 0.1 AND p.alt::DOUBLE - a.elevation <= 2000
WHERE distance < 1
