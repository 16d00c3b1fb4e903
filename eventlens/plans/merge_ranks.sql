-- Popularity, trend and hot ranks of every primary item over the 3650 days before 2026-04-01 UTC.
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
), w AS (
    SELECT coalesce(target_entity_id, '') AS item_id, ts FROM stored WHERE indicator = (SELECT indicator FROM prim)
), c AS (
    SELECT item_id,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 315360000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 157680000 SECOND) AS older,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 157680000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS newer,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 315360000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 210240000 SECOND) AS old,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 210240000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 105120000 SECOND) AS middle,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 105120000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS new,
        count(*) FILTER (WHERE ts > TIMESTAMPTZ '2026-04-01 00:00:00+00' - INTERVAL 315360000 SECOND AND ts < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS allw
    FROM w GROUP BY item_id
)
SELECT i.item_id,
       CASE WHEN c.allw > 0 THEN CAST(c.allw AS DOUBLE) END AS pop_rank,
       CASE WHEN c.older > 0 AND c.newer > 0 THEN CAST(c.newer - c.older AS DOUBLE) END AS trend_rank,
       CASE WHEN c.old > 0 AND c.middle > 0 AND c.new > 0 THEN CAST((c.new - c.middle) - (c.middle - c.old) AS DOUBLE) END AS hot_rank
FROM (SELECT DISTINCT target_id AS item_id FROM limited WHERE indicator = (SELECT indicator FROM prim)) i
LEFT JOIN c ON c.item_id = i.item_id
