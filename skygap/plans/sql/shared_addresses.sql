-- The addresses that several aircraft used in one minute.
WITH address_minutes AS (
    SELECT icao, snapshot_ts, count(DISTINCT reg) FILTER (reg <> '') AS regs,
        regs > 1 OR max(lat) FILTER (isfinite(lat)) - min(lat) FILTER (isfinite(lat)) > 1 AS clashes
    FROM aircraft_reports
    WHERE icao IS NOT NULL
    GROUP BY icao, snapshot_ts
)
SELECT icao, count(*) AS minutes_seen, count(*) FILTER (clashes) AS clash_minutes,
    min(snapshot_ts) FILTER (clashes) AS first_clash, max(regs) AS max_regs
FROM address_minutes
GROUP BY icao
HAVING clash_minutes > 0
