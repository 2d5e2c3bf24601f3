-- Staged readings at most 60 whole seconds after the previous one of their leg and logger.
SELECT leg_id, device_id, reading_id, reading_ts, prev_reading_ts
FROM readings_with_prev
WHERE prev_reading_ts IS NOT NULL
  AND trunc((epoch_us(reading_ts) - epoch_us(prev_reading_ts)) / 1000000.0) <= 60
