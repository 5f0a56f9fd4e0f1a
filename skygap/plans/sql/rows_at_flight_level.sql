-- The log rows whose first aircraft is above 18,000 feet.
SELECT * FROM encounter_log WHERE alt > 18000
