-- Bronze rows flagged hot (raw temperature above 80 or NaN), corrupt (no humidity)
-- and warned (status exactly 'WARNING'). Flags are never null.
SELECT *,
       coalesce(temperature > 80.0 OR isnan(temperature), false) AS is_hot,
       humidity IS NULL AS is_corrupt,
       coalesce(status = 'WARNING', false) AS is_warned
FROM bronze_readings
