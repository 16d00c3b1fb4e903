-- Users shared by every ordered pair of distinct primary items.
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
)
, a AS (SELECT user_id, target_id FROM limited WHERE indicator = (SELECT indicator FROM prim))
SELECT x.target_id AS item_id, y.target_id AS other_id, count(*) AS both FROM a x JOIN a y ON x.user_id = y.user_id AND x.target_id <> y.target_id GROUP BY 1, 2
