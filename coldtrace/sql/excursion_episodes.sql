-- Runs of out-of-range readings per leg, by the difference of two row numbers.
SELECT leg_id, row_number() OVER (PARTITION BY leg_id ORDER BY first_reading_ts, first_id) AS episode,
       first_reading_ts, last_reading_ts, readings, minutes_out_of_range, max_temp_deviation_c
FROM (
    SELECT leg_id, min(reading_ts) AS first_reading_ts, arg_min(reading_id, place) AS first_id,
           max(reading_ts) AS last_reading_ts, count(*) AS readings,
           CAST(sum(greatest(minutes_until_next_reading_or_leg_end, 0)) AS BIGINT) AS minutes_out_of_range,
           max(deviation_c) AS max_temp_deviation_c
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY leg_id, deviation_c > 0 ORDER BY place) AS run
        FROM (SELECT v.*, r.reading_ts,
                     row_number() OVER (PARTITION BY v.leg_id ORDER BY r.reading_ts, v.reading_id) AS place
              FROM range_deviation v JOIN dedup_readings r ON v.reading_id = r.reading_id
              WHERE NOT v.is_drift_flagged AND v.temperature_value_c IS NOT NULL AND v.deviation_c IS NOT NULL))
    WHERE deviation_c > 0
    GROUP BY leg_id, run)
