-- Each pair's first second, and every first second at least two minutes after an alert.
-- uses: unordered_log
WITH RECURSIVE pair_seconds AS (
    SELECT DISTINCT icao_a, icao_b, pos_time FROM unordered_log
), successors AS MATERIALIZED (
    SELECT a.*, b.pos_time AS next_time
    FROM pair_seconds a ASOF JOIN pair_seconds b ON a.icao_a = b.icao_a AND a.icao_b = b.icao_b AND a.pos_time + 120 <= b.pos_time
), alerts AS (
    SELECT icao_a, icao_b, min(pos_time) AS pos_time, 1::BIGINT AS alert_no FROM pair_seconds GROUP BY icao_a, icao_b
    UNION ALL
    SELECT icao_a, icao_b, next_time, alert_no + 1 FROM alerts JOIN successors USING (icao_a, icao_b, pos_time)
)
SELECT * FROM alerts
