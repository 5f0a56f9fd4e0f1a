-- Each pair's totals, and what the batch from 2020 on did to them.
SELECT icao, icao2, count(*) AS num_points, min(pos_time) AS first_time, max(pos_time) AS last_time,
    min(distance) AS min_distance,
    CASE WHEN last_time < 1577836800 THEN 'kept' WHEN first_time >= 1577836800 THEN 'inserted' ELSE 'updated' END AS outcome
FROM encounter_log
GROUP BY icao, icao2
