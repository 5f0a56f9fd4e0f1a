-- What the lake holds for each hour of the landed day.
-- uses: landed_records
SELECT run_day AS utc_day, hour(timezone('UTC', snapshot_ts))::INTEGER AS utc_hour,
    count(DISTINCT file_id) AS files, count(*) AS records, count(DISTINCT icao) AS aircraft,
    coalesce(sum(len(trail)), 0)::BIGINT AS trail_numbers
FROM landed_records
WHERE run_day = DATE '2017-01-01'
GROUP BY ALL
