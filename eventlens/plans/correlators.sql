-- Top correlated ids per item and indicator by LLR, ties by id.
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
), a AS (
    SELECT user_id, target_id FROM limited WHERE indicator = (SELECT indicator FROM prim)
), counts AS (
    SELECT b.indicator, a.target_id AS item_id, b.target_id AS other_id, count(*) AS both
    FROM a JOIN limited b ON a.user_id = b.user_id
    WHERE NOT (b.indicator = (SELECT indicator FROM prim) AND a.target_id = b.target_id)
    GROUP BY 1, 2, 3
), marg AS (
    SELECT indicator, target_id, count(*) AS users FROM limited GROUP BY 1, 2
), k AS (
    SELECT c.indicator, c.item_id, c.other_id,
           CAST(c.both AS DOUBLE) AS k11,
           CAST(ma.users - c.both AS DOUBLE) AS k12,
           CAST(mb.users - c.both AS DOUBLE) AS k21,
           CAST((SELECT count(DISTINCT user_id) FROM a) - ma.users - mb.users + c.both AS DOUBLE) AS k22
    FROM counts c
    JOIN marg ma ON ma.indicator = (SELECT indicator FROM prim) AND ma.target_id = c.item_id
    JOIN marg mb ON mb.indicator = c.indicator AND mb.target_id = c.other_id
), raw AS (
    SELECT indicator, item_id, other_id, 2 * (
        ((CASE WHEN (k11 + k12 + k21 + k22) > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END) - (CASE WHEN (k11 + k12) > 0 THEN (k11 + k12) * ln(k11 + k12) ELSE 0 END) - (CASE WHEN (k21 + k22) > 0 THEN (k21 + k22) * ln(k21 + k22) ELSE 0 END))
      + ((CASE WHEN (k11 + k12 + k21 + k22) > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END) - (CASE WHEN (k11 + k21) > 0 THEN (k11 + k21) * ln(k11 + k21) ELSE 0 END) - (CASE WHEN (k12 + k22) > 0 THEN (k12 + k22) * ln(k12 + k22) ELSE 0 END))
      - ((CASE WHEN (k11 + k12 + k21 + k22) > 0 THEN (k11 + k12 + k21 + k22) * ln(k11 + k12 + k21 + k22) ELSE 0 END) - (CASE WHEN (k11) > 0 THEN (k11) * ln(k11) ELSE 0 END) - (CASE WHEN (k12) > 0 THEN (k12) * ln(k12) ELSE 0 END) - (CASE WHEN (k21) > 0 THEN (k21) * ln(k21) ELSE 0 END) - (CASE WHEN (k22) > 0 THEN (k22) * ln(k22) ELSE 0 END))
    ) AS r
    FROM k
), scored AS (
    SELECT indicator, item_id, other_id, CASE WHEN r < 1e-9 THEN 0.0 ELSE r END AS llr FROM raw
), cfg AS (
    SELECT DISTINCT indicator, max_correlators, coalesce(min_llr, 0.0) AS min_llr
    FROM indicator_settings WHERE engine = 'recommender'
), ranked AS (
    SELECT s.indicator, s.item_id, s.other_id AS correlated_id, s.llr, cfg.max_correlators,
           row_number() OVER (PARTITION BY s.indicator, s.item_id ORDER BY round(s.llr, 9) DESC, s.other_id) AS position
    FROM scored s JOIN cfg ON cfg.indicator = s.indicator
    WHERE s.llr > 0 AND s.llr >= cfg.min_llr
)
SELECT indicator, item_id, correlated_id, llr, CAST(position AS INTEGER) AS position FROM ranked WHERE position <= max_correlators
