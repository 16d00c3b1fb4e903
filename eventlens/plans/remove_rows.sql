-- Navigation log rows left after removing the unknown 'scroll' events.
SELECT ingest_seq FROM nav_events WHERE NOT coalesce(event = 'scroll', false)
