-- Pairs under 5 km, southern aircraft first, whose first aircraft is at no airport.
-- uses: simultaneous_pairs
SELECT p.* FROM (FROM simultaneous_pairs WHERE (lat, icao) < (lat2, icao2) AND distance < 5) p
ANTI JOIN airports a ON abs(p.lat - a.lat) <= 0.1 AND abs(p.lon - a.lon) <= 0.1 AND p.alt::DOUBLE - a.elevation <= 2000
