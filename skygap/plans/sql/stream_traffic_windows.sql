-- Aircraft per sliding window and cell.
WITH counted AS (
    SELECT icao, snapshot_ts, lat, lon, floor(epoch(snapshot_ts) / 300) * 300 - unnest([0, 300]) AS start_second
    FROM aircraft_reports
    WHERE icao IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
        AND abs(epoch_us(arrived_at) - epoch_us(snapshot_ts)) <= 600000000
)
SELECT to_timestamp(start_second) AS window_start, floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon,
    count(DISTINCT icao) AS aircraft, count(DISTINCT (icao, snapshot_ts)) AS aircraft_minutes
FROM counted
GROUP BY ALL
