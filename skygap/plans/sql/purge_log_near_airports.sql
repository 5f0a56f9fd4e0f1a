-- Per day, the log rows that the airport list removes.
WITH judged AS (
    SELECT pos_time,
        EXISTS (FROM airports a WHERE abs(e.lat - a.lat) <= 0.1 AND abs(e.lon - a.lon) <= 0.1
            AND e.alt::DOUBLE - a.elevation <= 2000) AS first_there,
        EXISTS (FROM airports a WHERE abs(e.lat2 - a.lat) <= 0.1 AND abs(e.lon2 - a.lon) <= 0.1
            AND e.alt2::DOUBLE - a.elevation <= 2000) AS second_there
    FROM encounter_log e
)
SELECT epoch_ms(pos_time * 1000)::DATE AS utc_day, count(*) AS rows_before, count(*) FILTER (first_there) AS removed,
    rows_before - removed AS rows_after, count(*) FILTER (second_there AND NOT first_there) AS second_only
FROM judged
GROUP BY utc_day
