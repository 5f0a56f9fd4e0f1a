-- Counts by day, altitude class and type, with all subtotals.
-- uses: unordered_log
SELECT grouping(utc_day, high, ac_type)::INTEGER AS totals, utc_day, high, ac_type, count(*) AS num_points,
    count(DISTINCT (icao, icao2, pos_time)) AS encounters, count(DISTINCT (icao, icao2)) AS pairs,
    min(distance) AS min_distance
FROM (SELECT *, alt > 18000 AS high FROM unordered_log)
GROUP BY CUBE (utc_day, high, ac_type)
HAVING count(*) > 0
