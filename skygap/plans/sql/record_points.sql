-- The trail points of the complete records in scoped_records, which the user of this file supplies.
WITH cleaned AS (
    SELECT * EXCLUDE (trail, alt, lat, lon, pos_time_ms),
        [0, 0, 0, 0] || list_transform(trail, lambda x: CASE WHEN x <> 0 AND isfinite(x) THEN x END) AS padded,
        unnest(range(greatest(1, (len(trail) + 3) // 4)))::INTEGER AS point_no
    FROM scoped_records
    WHERE icao IS NOT NULL AND reg IS NOT NULL AND alt IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
        AND pos_time_ms IS NOT NULL AND trail IS NOT NULL
), numbered AS (
    SELECT * EXCLUDE (padded),
        list_transform(range(4 * point_no + 5, 4 * point_no + 9),
            lambda i: padded[CASE WHEN i <= len(padded) THEN i ELSE i - 4 END]) AS point
    FROM cleaned
)
SELECT * EXCLUDE (point), try_cast(trunc(point[4]) AS BIGINT) AS alt, point[1] AS lat, point[2] AS lon,
    try_cast(trunc(point[3] / 1000) AS BIGINT) AS pos_time
FROM numbered
