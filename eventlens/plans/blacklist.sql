-- Items each query must not return: its blacklist, its own item and set unless asked, the user's primary history.
-- Each query user's newest distinct targets per indicator (3000 read, 100 kept per indicator).
WITH ind AS (
    SELECT DISTINCT indicator, unnest(list_distinct(list_append(aliases, indicator))) AS alias
    FROM indicator_settings WHERE engine = 'recommender'
), prim AS (
    SELECT indicator FROM indicator_settings WHERE engine = 'recommender' ORDER BY position, indicator LIMIT 1
), t AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                     OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}')
                   THEN try_cast(event_time AS TIMESTAMPTZ) END AS ts
    FROM ur_events
), valid AS (
    SELECT * FROM t
    WHERE event IS NOT NULL AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND entity_id <> '' AND ts IS NOT NULL
), mapped AS (
    SELECT v.*, i.indicator FROM valid v JOIN ind i ON v.event = i.alias
), udel AS (
    SELECT entity_id, max(ingest_seq) AS dseq FROM valid WHERE event = '$delete' AND entity_type = 'user' GROUP BY entity_id
), stored AS (
    SELECT m.* FROM mapped m LEFT JOIN udel d ON m.entity_id = d.entity_id WHERE d.dseq IS NULL OR m.ingest_seq > d.dseq
), pairs AS (
    SELECT DISTINCT indicator, entity_id AS user_id, target_entity_id AS target_id FROM stored
    WHERE entity_id <> '' AND target_entity_id IS NOT NULL AND target_entity_id <> ''
), limited AS (
    SELECT * FROM pairs WHERE indicator = (SELECT indicator FROM prim)
    UNION ALL
    SELECT * FROM pairs WHERE indicator <> (SELECT indicator FROM prim)
      AND user_id IN (SELECT user_id FROM pairs WHERE indicator = (SELECT indicator FROM prim))
), q AS (
    SELECT query_id, user_id, indicator_names FROM rec_queries WHERE user_id IS NOT NULL
), ev AS (
    SELECT entity_id AS user_id, indicator, target_entity_id AS target_id, ts, ingest_seq FROM stored
    WHERE target_entity_id IS NOT NULL AND target_entity_id <> '' AND entity_id IN (SELECT user_id FROM q)
), recent AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, ingest_seq DESC) AS rn FROM ev
), j AS (
    SELECT q.query_id, r.indicator, r.target_id, r.ts, r.ingest_seq FROM recent r JOIN q ON r.user_id = q.user_id
    WHERE r.rn <= 3000 AND (q.indicator_names IS NULL OR list_contains(q.indicator_names, r.indicator))
), top AS (
    SELECT *, row_number() OVER (PARTITION BY query_id, indicator ORDER BY ts DESC, ingest_seq DESC) AS rn2 FROM j
), hist AS (
    SELECT DISTINCT query_id, indicator, target_id FROM top WHERE rn2 <= 100
), bl AS (
    SELECT query_id, unnest(blacklist_items) AS item_id FROM rec_queries
    UNION ALL SELECT query_id, item_id FROM rec_queries WHERE NOT coalesce(return_self, false)
    UNION ALL SELECT query_id, unnest(item_set) AS item_id FROM rec_queries WHERE NOT coalesce(return_self, false)
    UNION ALL SELECT query_id, target_id AS item_id FROM hist WHERE indicator = (SELECT indicator FROM prim)
)
SELECT DISTINCT query_id, item_id FROM bl WHERE item_id IS NOT NULL
