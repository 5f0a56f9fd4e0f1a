-- The chosen points that are complete and airborne.
-- uses: chosen_points
SELECT * FROM chosen_points WHERE alt > 500 AND lat IS NOT NULL AND lon IS NOT NULL AND pos_time IS NOT NULL
