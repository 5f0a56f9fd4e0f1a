-- The punctual records in one scope, and all records in another.
SELECT 'before' AS scope, * FROM aircraft_reports WHERE epoch_us(arrived_at) - epoch_us(snapshot_ts) <= 600000000
UNION ALL
SELECT 'after', * FROM aircraft_reports
