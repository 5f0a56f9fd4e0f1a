-- Each record in the scope of its snapshot, and in one scope with all others.
SELECT epoch_us(snapshot_ts)::VARCHAR AS scope, * FROM aircraft_reports
UNION ALL
SELECT 'together', * FROM aircraft_reports
