-- The log with the first second of each row's episode.
-- uses: unordered_log
SELECT *, max(pos_time) FILTER (opens) OVER (PARTITION BY icao_a, icao_b ORDER BY pos_time) AS start_time
FROM (
    SELECT *, coalesce(pos_time - lag(pos_time) OVER (PARTITION BY icao_a, icao_b ORDER BY pos_time) > 60, true) AS opens
    FROM unordered_log
)
