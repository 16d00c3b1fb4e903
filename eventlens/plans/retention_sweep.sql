-- Log rows whose event time is within 365 days before 2027-01-15 UTC.
SELECT ingest_seq, event_id, event, entity_type, entity_id, target_entity_type, target_entity_id, properties, event_time, creation_time
FROM ur_events
WHERE CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
             OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
           THEN try_cast(event_time AS TIMESTAMPTZ) END > TIMESTAMPTZ '2027-01-15 00:00:00+00' - INTERVAL 365 DAY
