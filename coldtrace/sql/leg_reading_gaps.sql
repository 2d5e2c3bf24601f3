-- Per leg: expected and received readings, missing count and longest gap in minutes.
SELECT l.leg_id, l.expected_readings,
       CAST(coalesce(g.received, 0) AS BIGINT) AS received_readings,
       CAST(greatest(l.expected_readings - coalesce(g.received, 0), 0) AS BIGINT) AS missing_readings,
       CAST(g.longest_gap AS BIGINT) AS longest_gap_minutes
FROM (SELECT leg_id, CAST(floor((epoch_us(leg_end_ts) - epoch_us(leg_start_ts)) / 900000000.0) + 1 AS BIGINT) AS expected_readings
      FROM resolve_leg_metadata) l
LEFT JOIN (
    SELECT leg_id, count(*) AS received, max(gap) AS longest_gap FROM (
        SELECT leg_id,
               trunc((epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER (PARTITION BY leg_id ORDER BY reading_ts, reading_id))) / 60000000.0) AS gap
        FROM dedup_readings)
    GROUP BY leg_id
) g ON l.leg_id = g.leg_id
