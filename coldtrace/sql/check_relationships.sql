-- Non-null child values with no parent row, with the child rows holding each.
SELECT 'shipments' AS child_table, 'product_id' AS child_column, product_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM shipments WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL SELECT 'shipments', 'route_id', route_id, count(*)
FROM shipments WHERE route_id IS NOT NULL AND route_id NOT IN (SELECT route_id FROM routes WHERE route_id IS NOT NULL) GROUP BY route_id
UNION ALL SELECT 'shipments', 'carrier_id', carrier_id, count(*)
FROM shipments WHERE carrier_id IS NOT NULL AND carrier_id NOT IN (SELECT carrier_id FROM carriers WHERE carrier_id IS NOT NULL) GROUP BY carrier_id
UNION ALL SELECT 'shipment_legs', 'shipment_id', shipment_id, count(*)
FROM shipment_legs WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) GROUP BY shipment_id
UNION ALL SELECT 'sensor_readings', 'leg_id', leg_id, count(*)
FROM sensor_readings WHERE leg_id IS NOT NULL AND leg_id NOT IN (SELECT leg_id FROM shipment_legs WHERE leg_id IS NOT NULL) GROUP BY leg_id
UNION ALL SELECT 'shipment_events', 'shipment_id', shipment_id, count(*)
FROM shipment_events WHERE shipment_id IS NOT NULL AND shipment_id NOT IN (SELECT shipment_id FROM shipments WHERE shipment_id IS NOT NULL) GROUP BY shipment_id
UNION ALL SELECT 'shipment_events', 'leg_id', leg_id, count(*)
FROM shipment_events WHERE leg_id IS NOT NULL AND leg_id NOT IN (SELECT leg_id FROM shipment_legs WHERE leg_id IS NOT NULL) GROUP BY leg_id
