-- Every expected time written out and compared with every reading of its leg.
SELECT leg_id, device_id, CAST(sum(expected) AS BIGINT) AS expected_readings,
       CAST(sum(received) AS BIGINT) AS received_readings,
       CAST(greatest(sum(expected) - sum(received), 0) AS BIGINT) AS missing_readings
FROM (
    SELECT leg_id, device_id, 0 AS expected, 1 AS received
    FROM dedup_readings WHERE leg_id IN (SELECT leg_id FROM resolve_leg_metadata)
    UNION ALL
    SELECT leg_id, coalesce(nearest, own_device), 1, 0
    FROM (
        SELECT t.leg_id, t.own_device, d.device_id AS nearest,
               row_number() OVER (PARTITION BY t.leg_id, t.due
                                  ORDER BY abs(epoch_us(d.reading_ts) - t.due), d.reading_ts, d.reading_id) AS place
        FROM (SELECT leg_id, device_id AS own_device,
                     unnest(range(epoch_us(leg_start_ts), epoch_us(leg_end_ts) + 1, 900000000)) AS due
              FROM resolve_leg_metadata) t
        LEFT JOIN dedup_readings d ON d.leg_id = t.leg_id)
    WHERE place = 1)
GROUP BY leg_id, device_id
