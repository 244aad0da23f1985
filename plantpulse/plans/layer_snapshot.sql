-- Every committed silver row, unchanged.
SELECT * FROM silver_readings
