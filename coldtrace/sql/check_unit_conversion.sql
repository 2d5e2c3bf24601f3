-- Normalized readings whose Celsius value disagrees with the conversion rule.
SELECT reading_id, temperature_unit, temperature_value, temperature_value_c
FROM normalize_units
WHERE temperature_value IS NOT NULL
  AND ((temperature_unit = 'F' AND (temperature_value_c IS NULL OR abs(temperature_value_c - (temperature_value - 32) * 5 / 9) > 0.01))
    OR (temperature_unit = 'C' AND temperature_value_c IS DISTINCT FROM temperature_value))
