-- Exploration rate per query of an existing group, shrinking linearly over the test period.
WITH t AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(event_time AS TIMESTAMPTZ) END AS ts, CASE WHEN regexp_full_match(creation_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(creation_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(creation_time AS TIMESTAMPTZ) END AS ct FROM bandit_events
), valid AS (
    SELECT * FROM t WHERE event IS NOT NULL AND entity_type IS NOT NULL AND entity_id IS NOT NULL AND ts IS NOT NULL
), ge AS (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY ct DESC, event_id DESC) AS rk
    FROM valid WHERE entity_type IN ('group', 'testGroup') AND event IN ('$set', '$delete')
), groups AS (
    SELECT entity_id AS group_id,
           CASE WHEN regexp_full_match(json_extract_string(properties, '$.testPeriodStart'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(json_extract_string(properties, '$.testPeriodStart'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(json_extract_string(properties, '$.testPeriodStart') AS TIMESTAMPTZ) END AS period_start,
           CASE WHEN regexp_full_match(json_extract_string(properties, '$.testPeriodEnd'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(json_extract_string(properties, '$.testPeriodEnd'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(json_extract_string(properties, '$.testPeriodEnd') AS TIMESTAMPTZ) END AS period_end,
           coalesce(CAST(json_extract(properties, '$.pageVariants') AS VARCHAR[]), []) AS variants,
           ct AS defined_at, ct AS set_ct, event_id AS set_id
    FROM ge WHERE rk = 1 AND event = '$set'
), q AS (
    SELECT q.query_id, len(g.variants) AS v, 1.0 - 1.0 / len(g.variants) AS m,
           CAST(trunc((epoch_us(q.query_time) - epoch_us(g.period_start)) / 60000000.0) AS BIGINT) AS e,
           CAST(trunc((epoch_us(g.period_end) - epoch_us(g.period_start)) / 60000000.0) AS BIGINT) AS t,
           g.period_end, g.period_start
    FROM bandit_queries q JOIN groups g ON q.group_id = g.group_id
)
SELECT query_id, CASE
    WHEN period_end IS NULL OR period_start IS NULL THEN 0.0
    WHEN t = 0 THEN CASE WHEN e <= 0 THEN m ELSE 0.0 END
    ELSE greatest(0.0, least(m, m * (1.0 - e / t))) END AS epsilon
FROM q
