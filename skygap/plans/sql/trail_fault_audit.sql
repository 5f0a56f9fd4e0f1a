-- Faulty trails and points per hour.
WITH split AS (
    SELECT snapshot_ts, len(trail) AS numbers,
        list_transform(range(len(trail) // 4), lambda i: trail[4 * i + 1:4 * i + 4]) AS whole,
        list_filter(whole, lambda point: len(list_filter(point, lambda x: x <> 0 AND isfinite(x))) = 4) AS usable
    FROM aircraft_reports
)
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', snapshot_ts))) AS hour_start,
    count(*) AS records,
    count(*) FILTER (numbers IS NULL) AS null_trails,
    count(*) FILTER (numbers = 0) AS empty_trails,
    count(*) FILTER (numbers % 4 <> 0) AS ragged_trails,
    coalesce(sum(len(whole)), 0)::BIGINT AS whole_points,
    coalesce(sum(len(whole) - len(usable)), 0)::BIGINT AS lost_points,
    coalesce(sum(len(list_filter(usable,
        lambda point: point[3] NOT BETWEEN epoch_ms(snapshot_ts) - 300000 AND epoch_ms(snapshot_ts)))), 0)::BIGINT
        AS untimely_points
FROM split
GROUP BY hour_start
