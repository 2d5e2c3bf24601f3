-- Table volumes and counts of each injected data problem.
SELECT 'products' AS metric, CAST(count(*) AS BIGINT) AS value FROM products
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'shipment_legs', count(*) FROM shipment_legs
UNION ALL SELECT 'sensor_readings', count(*) FROM sensor_readings
UNION ALL SELECT 'shipment_events', count(*) FROM shipment_events
UNION ALL SELECT 'shipments_missing_product_ref', count(DISTINCT shipment_id) FROM shipments WHERE product_id IS NULL
UNION ALL SELECT 'shipments_missing_route_ref', count(DISTINCT shipment_id) FROM shipments WHERE route_id IS NULL
UNION ALL SELECT 'shipments_with_out_of_sequence_delivery', count(DISTINCT shipment_id) FROM shipment_events
          WHERE event_type = 'delivered' AND ingested_at < event_ts
UNION ALL SELECT 'duplicate_readings', (SELECT count(*) FROM stage_readings) - (SELECT count(*) FROM dedup_readings)
UNION ALL SELECT 'readings_dropped', coalesce(sum(greatest(
              CAST(floor((epoch_us(l.leg_end_ts) - epoch_us(l.leg_start_ts)) / 900000000.0) + 1 AS BIGINT) - coalesce(r.n, 0), 0)), 0)
          FROM stage_legs l LEFT JOIN (SELECT leg_id, count(*) AS n FROM dedup_readings GROUP BY leg_id) r ON l.leg_id = r.leg_id
UNION ALL SELECT 'readings_from_drifted_devices', count(*) FROM stage_readings
          WHERE device_id IN (SELECT device_id FROM device_drift WHERE is_drift_flagged)
