-- Received rows per UTC arrival day and route (indicator routes by indicator), with late arrivals.
WITH ind AS (
    SELECT DISTINCT indicator, unnest(list_distinct(list_append(aliases, indicator))) AS alias
    FROM indicator_settings WHERE engine = 'recommender'
), t AS (
    SELECT *, CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(event_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(event_time AS TIMESTAMPTZ) END AS ts FROM ur_events
), r AS (
    SELECT t.ingest_seq, t.entity_id, t.properties, t.creation_time, t.ts, i.indicator AS mapped, CASE
        WHEN t.event IS NULL OR t.entity_type IS NULL OR t.entity_id IS NULL OR t.entity_id = '' OR t.ts IS NULL THEN 'invalid'
        WHEN i.indicator IS NOT NULL THEN 'indicator'
        WHEN t.event = '$set' AND t.entity_type = 'item' THEN CASE WHEN (properties IS NOT NULL AND (NOT coalesce(json_valid(properties) AND json_type(properties) = 'OBJECT', false) OR coalesce(list_bool_or(list_transform(json_keys(properties), lambda k: json_type(json_extract(properties, '$."' || k || '"')) = 'VARCHAR' AND (CASE WHEN regexp_full_match(json_extract_string(properties, '$."' || k || '"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') OR regexp_full_match(json_extract_string(properties, '$."' || k || '"'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_cast(json_extract_string(properties, '$."' || k || '"') AS TIMESTAMPTZ) END) IS NULL)), false))) THEN 'invalid' ELSE 'item_set' END
        WHEN t.event = '$set' THEN 'error'
        WHEN t.event = '$delete' AND t.entity_type = 'user' THEN 'user_delete'
        WHEN t.event = '$delete' AND t.entity_type = 'item' THEN 'item_delete'
        WHEN t.event = '$delete' THEN 'error'
        ELSE 'ignored' END AS route
    FROM t LEFT JOIN ind i ON t.event = i.alias
)
SELECT CAST(timezone('UTC', creation_time) AS DATE) AS day,
       CASE WHEN route = 'indicator' THEN mapped ELSE route END AS route,
       count(*) AS events,
       count(*) FILTER (WHERE ts < creation_time - INTERVAL 1 DAY) AS late
FROM r GROUP BY 1, 2
