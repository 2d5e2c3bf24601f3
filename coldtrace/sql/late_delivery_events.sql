-- Deliveries received before some of their final leg's readings measured up to them.
SELECT e.event_id, e.shipment_id, e.leg_id, e.event_ts, e.ingested_at, CAST(count(*) AS BIGINT) AS readings_after
FROM stage_events e
JOIN dedup_readings r ON r.leg_id = e.leg_id AND r.reading_ts <= e.event_ts AND r.ingested_at > e.ingested_at
WHERE e.event_type = 'delivered' AND e.leg_id IS NOT NULL
GROUP BY e.event_id, e.shipment_id, e.leg_id, e.event_ts, e.ingested_at
