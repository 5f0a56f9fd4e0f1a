-- All landed records, in one scope.
SELECT 0 AS scope, * FROM aircraft_reports
