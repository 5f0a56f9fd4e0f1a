-- The periods in which each address kept its registration and callsign.
WITH chosen AS (
    SELECT icao, snapshot_ts, reg, callsign FROM aircraft_reports
    WHERE icao <> '' AND reg <> '' AND callsign <> ''
    QUALIFY row_number() OVER (PARTITION BY icao, snapshot_ts ORDER BY reg, callsign) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao ORDER BY snapshot_ts)
        - row_number() OVER (PARTITION BY icao, reg, callsign ORDER BY snapshot_ts) AS run
    FROM chosen
)
SELECT icao, min(snapshot_ts) AS valid_from,
    lead(min(snapshot_ts)) OVER (PARTITION BY icao ORDER BY min(snapshot_ts)) AS valid_to,
    reg, callsign, count(*) AS snapshots
FROM numbered
GROUP BY icao, reg, callsign, run
