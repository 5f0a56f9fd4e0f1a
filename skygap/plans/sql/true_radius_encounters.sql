-- Encounters by distance alone.
-- uses: pairs_within_five_km
SELECT icao, icao2, pos_time, lat, lon, lat2, lon2, alt_diff, distance,
    lat = lat2 OR abs(lat - lat2) > 0.01 OR abs(lon - lon2) > 0.01 AS missed
FROM pairs_within_five_km
WHERE distance < 1 AND alt_diff < 1000
