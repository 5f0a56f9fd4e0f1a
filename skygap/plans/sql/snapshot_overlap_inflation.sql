-- Points per pair when snapshots are taken alone and together.
-- uses: reports_alone_and_together as scoped_records, scoped_encounters
SELECT icao, icao2,
    count(*) FILTER (scope <> 'together') AS snapshot_points,
    count(DISTINCT pos_time) FILTER (scope <> 'together') AS snapshot_seconds,
    count(*) FILTER (scope = 'together') AS joint_points,
    count(DISTINCT pos_time) - snapshot_seconds AS missed_seconds
FROM scoped_encounters
GROUP BY icao, icao2
