-- The log rows around the map's centre on its opening day.
-- uses: rows_near_centre
SELECT * FROM rows_near_centre WHERE epoch_ms(pos_time * 1000)::DATE = DATE '2020-01-01'
