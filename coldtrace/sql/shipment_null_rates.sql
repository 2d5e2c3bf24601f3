-- Shipments lacking a product or route reference, and their rates.
SELECT shipments, null_product, null_route,
       CASE WHEN shipments > 0 THEN null_product / shipments END AS null_product_rate,
       CASE WHEN shipments > 0 THEN null_route / shipments END AS null_route_rate
FROM (
    SELECT CAST(count(DISTINCT shipment_id) AS BIGINT) AS shipments,
           CAST(count(DISTINCT CASE WHEN product_id IS NULL THEN shipment_id END) AS BIGINT) AS null_product,
           CAST(count(DISTINCT CASE WHEN route_id IS NULL THEN shipment_id END) AS BIGINT) AS null_route
    FROM stage_shipments
)
