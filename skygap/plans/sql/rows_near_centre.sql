-- The log rows around the map's centre, on any day so far.
SELECT * FROM encounter_log
WHERE lat BETWEEN 37.323::DOUBLE - 1 AND 37.323::DOUBLE + 1 AND lon BETWEEN -122.0527::DOUBLE - 1 AND -122.0527::DOUBLE + 1
    AND pos_time BETWEEN 0 AND epoch(now())
