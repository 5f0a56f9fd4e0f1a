-- The trail points within ten minutes of their record's arrival.
-- uses: all_reports as scoped_records, record_points
SELECT * FROM record_points WHERE abs(pos_time - floor(epoch(arrived_at))) <= 600
