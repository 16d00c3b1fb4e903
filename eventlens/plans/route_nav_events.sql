-- Route of every navigation log row.
WITH t AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                     OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
                   THEN try_cast(event_time AS TIMESTAMPTZ) END AS ts
    FROM nav_events)
SELECT ingest_seq, CASE
    WHEN event IS NULL OR entity_type IS NULL OR entity_id IS NULL OR entity_id = '' OR ts IS NULL THEN 'invalid'
    WHEN event = '$delete' AND entity_type = 'user' THEN 'user_delete'
    WHEN event = '$delete' AND entity_type = 'model' THEN 'model_delete'
    WHEN event = '$delete' THEN 'error'
    ELSE 'nav' END AS route
FROM t
