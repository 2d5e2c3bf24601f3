-- Null row counts of the raw columns declared not null, where any.
SELECT table_name, column_name, null_rows FROM (
    SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count_if(product_id IS NULL) AS BIGINT) AS null_rows FROM products
    UNION ALL SELECT 'products', 'safe_temp_min_c', count_if(safe_temp_min_c IS NULL) FROM products
    UNION ALL SELECT 'products', 'safe_temp_max_c', count_if(safe_temp_max_c IS NULL) FROM products
    UNION ALL SELECT 'carriers', 'carrier_id', count_if(carrier_id IS NULL) FROM carriers
    UNION ALL SELECT 'routes', 'route_id', count_if(route_id IS NULL) FROM routes
    UNION ALL SELECT 'shipments', 'shipment_id', count_if(shipment_id IS NULL) FROM shipments
    UNION ALL SELECT 'shipments', 'carrier_id', count_if(carrier_id IS NULL) FROM shipments
    UNION ALL SELECT 'shipment_legs', 'leg_id', count_if(leg_id IS NULL) FROM shipment_legs
    UNION ALL SELECT 'shipment_legs', 'shipment_id', count_if(shipment_id IS NULL) FROM shipment_legs
    UNION ALL SELECT 'shipment_legs', 'device_id', count_if(device_id IS NULL) FROM shipment_legs
    UNION ALL SELECT 'sensor_readings', 'reading_id', count_if(reading_id IS NULL) FROM sensor_readings
    UNION ALL SELECT 'sensor_readings', 'leg_id', count_if(leg_id IS NULL) FROM sensor_readings
    UNION ALL SELECT 'shipment_events', 'event_id', count_if(event_id IS NULL) FROM shipment_events
    UNION ALL SELECT 'shipment_events', 'shipment_id', count_if(shipment_id IS NULL) FROM shipment_events
    UNION ALL SELECT 'shipment_events', 'leg_id', count_if(leg_id IS NULL) FROM shipment_events
) WHERE null_rows > 0
