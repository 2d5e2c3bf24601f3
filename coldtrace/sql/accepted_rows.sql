-- Raw tables without the rows that break a rule or refer to a row that does.  These take the place of
-- the raw tables in the models that follow.
products AS (
    SELECT DISTINCT * FROM main.products
    WHERE product_id IS NOT NULL AND safe_temp_min_c IS NOT NULL AND safe_temp_max_c IS NOT NULL
),
carriers AS (
    SELECT DISTINCT * FROM main.carriers
    WHERE carrier_id IS NOT NULL
      AND coalesce(fuel_type IN ('diesel', 'biodiesel', 'electric', 'jet_fuel', 'marine_diesel'), true)
),
routes AS (
    SELECT DISTINCT * FROM main.routes
    WHERE route_id IS NOT NULL AND coalesce(transport_mode IN ('truck', 'rail', 'air', 'sea'), true)
),
shipments AS (
    SELECT DISTINCT * FROM main.shipments
    WHERE shipment_id IS NOT NULL AND carrier_id IN (SELECT carrier_id FROM carriers)
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
      AND (route_id IS NULL OR route_id IN (SELECT route_id FROM routes))
),
shipment_legs AS (
    SELECT DISTINCT * FROM main.shipment_legs
    WHERE leg_id IS NOT NULL AND device_id IS NOT NULL AND shipment_id IN (SELECT shipment_id FROM shipments)
),
sensor_readings AS (
    SELECT DISTINCT * FROM main.sensor_readings
    WHERE reading_id IS NOT NULL AND leg_id IN (SELECT leg_id FROM shipment_legs)
      AND coalesce(temperature_unit IN ('C', 'F'), true)
      AND temperature_value IS NOT NULL AND NOT isnan(temperature_value)
),
shipment_events AS (
    SELECT DISTINCT * FROM main.shipment_events
    WHERE event_id IS NOT NULL AND shipment_id IN (SELECT shipment_id FROM shipments)
      AND leg_id IN (SELECT leg_id FROM shipment_legs)
      AND coalesce(event_type IN ('picked_up', 'arrived_checkpoint', 'delivered'), true)
),
