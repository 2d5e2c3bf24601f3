-- Per shipment: event count, latest event by sequence, and delivery state.
SELECT shipment_id,
       CAST(count(*) AS BIGINT) AS events,
       arg_max(event_id, event_sequence) AS last_event_id,
       arg_max(event_type, event_sequence) AS last_event_type,
       arg_max(event_ts, event_sequence) AS last_event_ts,
       coalesce(bool_or(event_type = 'delivered'), false) AS is_delivered,
       min(CASE WHEN event_type = 'delivered' THEN event_ts END) AS delivered_ts
FROM sequence_events GROUP BY shipment_id
