-- One row with both event counts when sequencing changed the row count.
SELECT staged_events, sequenced_events FROM (
    SELECT (SELECT CAST(count(*) AS BIGINT) FROM stage_events) AS staged_events,
           (SELECT CAST(count(*) AS BIGINT) FROM sequence_events) AS sequenced_events
) WHERE staged_events <> sequenced_events
