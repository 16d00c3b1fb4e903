-- Examples, mean cost and conversions per test group and variant.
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
), usage AS (
    SELECT v.entity_id AS user_id, g.group_id, v.target_entity_id AS variant,
           coalesce(json_type(json_extract(v.properties, '$.converted')) = 'BOOLEAN'
                    AND CAST(json_extract(v.properties, '$.converted') AS BOOLEAN), false) AS converted,
           v.ct, v.event_id
    FROM valid v JOIN groups g ON json_extract_string(v.properties, '$.testGroupId') = g.group_id
    WHERE NOT starts_with(v.event, '$') AND (v.ct > g.set_ct OR (v.ct = g.set_ct AND v.event_id > g.set_id))
), latest AS (
    SELECT *, row_number() OVER (PARTITION BY group_id, user_id ORDER BY ct DESC, event_id DESC) AS rk FROM usage
), stored AS (
    SELECT group_id, user_id, variant AS shown, converted FROM latest WHERE rk = 1
), ex AS (
    SELECT s.group_id, s.user_id, CAST(i AS INTEGER) AS variant_index, g.variants[i + 1] AS variant,
           CASE WHEN g.variants[i + 1] = s.shown AND s.converted THEN 0.0
                WHEN g.variants[i + 1] = s.shown THEN 2.0 ELSE 1.0 END AS cost
    FROM stored s JOIN groups g ON g.group_id = s.group_id, unnest(range(len(g.variants))) AS r(i)
)
SELECT group_id, variant_index, any_value(variant) AS variant, count(*) AS examples, avg(cost) AS mean_cost,
       count(*) FILTER (WHERE cost = 0) AS conversions
FROM ex GROUP BY group_id, variant_index
