-- Fact rows with a null key or a missing-metadata flag that disagrees with UNKNOWN use.
SELECT leg_id, product_id, route_id, carrier_id, has_missing_metadata
FROM leg_conditions
WHERE product_id IS NULL OR route_id IS NULL OR carrier_id IS NULL
   OR has_missing_metadata IS DISTINCT FROM coalesce(product_id = 'UNKNOWN' OR route_id = 'UNKNOWN', false)
