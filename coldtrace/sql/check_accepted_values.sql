-- Non-null values outside the accepted lists, with the rows holding each.
SELECT 'carriers' AS table_name, 'fuel_type' AS column_name, fuel_type AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM carriers WHERE fuel_type IS NOT NULL AND fuel_type NOT IN ('diesel', 'biodiesel', 'electric', 'jet_fuel', 'marine_diesel') GROUP BY fuel_type
UNION ALL SELECT 'routes', 'transport_mode', transport_mode, count(*)
FROM routes WHERE transport_mode IS NOT NULL AND transport_mode NOT IN ('truck', 'rail', 'air', 'sea') GROUP BY transport_mode
UNION ALL SELECT 'sensor_readings', 'temperature_unit', temperature_unit, count(*)
FROM sensor_readings WHERE temperature_unit IS NOT NULL AND temperature_unit NOT IN ('C', 'F') GROUP BY temperature_unit
UNION ALL SELECT 'shipment_events', 'event_type', event_type, count(*)
FROM shipment_events WHERE event_type IS NOT NULL AND event_type NOT IN ('picked_up', 'arrived_checkpoint', 'delivered') GROUP BY event_type
