-- Pickups not first and deliveries not last in their shipment.
SELECT event_id, shipment_id, event_type, event_sequence, events_in_shipment FROM (
    SELECT *, CAST(count(*) OVER (PARTITION BY shipment_id) AS BIGINT) AS events_in_shipment FROM sequence_events
) WHERE (event_type = 'picked_up' AND event_sequence <> 1)
     OR (event_type = 'delivered' AND event_sequence <> events_in_shipment)
