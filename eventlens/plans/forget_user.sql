-- The log without the rows of its two most active users (ties by id).
WITH gone AS (
    SELECT entity_id FROM ur_events WHERE entity_type = 'user' AND entity_id IS NOT NULL
    GROUP BY entity_id ORDER BY count(*) DESC, entity_id LIMIT 2
)
SELECT ingest_seq, entity_type, entity_id, event FROM ur_events
WHERE NOT coalesce(entity_type = 'user' AND entity_id IN (SELECT entity_id FROM gone), false)
