-- Encounters, pairs and aircraft under each combination of limits.
-- uses: pairs_within_five_km
WITH limits AS (
    SELECT limit_m, unnest([100, 500, 1000, 2000]) AS limit_ft FROM (SELECT unnest([150, 500, 1000, 2000, 5000]) AS limit_m)
)
SELECT limit_m, limit_ft, count(icao) AS encounters,
    count(DISTINCT list_sort([icao, icao2])) FILTER (icao IS NOT NULL) AS pairs,
    len(list_distinct(list(icao) || list(icao2))) AS aircraft
FROM limits LEFT JOIN pairs_within_five_km ON distance < limit_m / 1000 AND alt_diff < limit_ft
GROUP BY ALL
