-- Query rules (no configured rules); identical rules count once.
SELECT DISTINCT query_id, r.name AS name, r.bias AS bias, r."values" AS "values"
FROM (SELECT query_id, unnest(rules) AS r FROM rec_queries)
