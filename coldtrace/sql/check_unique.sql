-- Non-null key values held by more than one raw row, per declared key.
SELECT table_name, column_name, value, occurrences FROM (
    SELECT 'products' AS table_name, 'product_id' AS column_name, product_id AS value, CAST(count(*) AS BIGINT) AS occurrences FROM products WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL SELECT 'carriers', 'carrier_id', carrier_id, count(*) FROM carriers WHERE carrier_id IS NOT NULL GROUP BY carrier_id
    UNION ALL SELECT 'routes', 'route_id', route_id, count(*) FROM routes WHERE route_id IS NOT NULL GROUP BY route_id
    UNION ALL SELECT 'shipments', 'shipment_id', shipment_id, count(*) FROM shipments WHERE shipment_id IS NOT NULL GROUP BY shipment_id
    UNION ALL SELECT 'shipment_legs', 'leg_id', leg_id, count(*) FROM shipment_legs WHERE leg_id IS NOT NULL GROUP BY leg_id
    UNION ALL SELECT 'sensor_readings', 'reading_id', reading_id, count(*) FROM sensor_readings WHERE reading_id IS NOT NULL GROUP BY reading_id
    UNION ALL SELECT 'shipment_events', 'event_id', event_id, count(*) FROM shipment_events WHERE event_id IS NOT NULL GROUP BY event_id
) WHERE occurrences > 1
