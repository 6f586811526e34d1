"""Reference SQL for the jobs in ``arbor.plans.landing`` (DuckDB dialect).

A line counts as one JSON object when DuckDB reads it as valid JSON of type
OBJECT; white-space-only lines are empty.
"""

LANDING_FILE_AUDIT = """
WITH f AS (SELECT file, line_no, regexp_matches(value, '^\\s*$') AS blank,
                  coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj
           FROM entity_lines)
SELECT file, count(*)::BIGINT AS total_lines,
       count(*) FILTER (WHERE blank)::BIGINT AS empty_lines,
       count(*) FILTER (WHERE NOT blank AND NOT obj)::BIGINT AS bad_lines,
       count(*) FILTER (WHERE NOT blank AND obj)::BIGINT AS good_lines,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM f GROUP BY file
"""

REPEATED_LINES = """
SELECT value, count(*)::BIGINT AS copies, count(DISTINCT file)::BIGINT AS files,
       min({'f': file, 'l': line_no}).f AS first_file,
       min({'f': file, 'l': line_no}).l AS first_line_no
FROM entity_lines
WHERE value <> ''
GROUP BY value
HAVING count(*) >= 2
"""

JSON_KEY_KINDS = """
WITH o AS (SELECT value::JSON AS j FROM entity_lines
           WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
k AS (SELECT unnest(json_keys(j)) AS key_name, j FROM o)
SELECT key_name,
       CASE json_type(j, '$."' || key_name || '"')
            WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN 'float' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' END AS kind,
       count(*)::BIGINT AS lines
FROM k GROUP BY 1, 2
"""

INGEST_ENTITY_LINES = """
WITH l AS (SELECT file, line_no,
                  CASE WHEN json_valid(value) THEN
                       CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
           FROM entity_lines),
g AS (SELECT * FROM l
      WHERE json_type(j, '$._id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$._table') = 'VARCHAR'),
a AS (SELECT *, TRY_CAST(j->>'$.age' AS DECIMAL(38, 9)) AS age_d FROM g)
SELECT file, line_no, (j->>'$._id')::BIGINT AS _id,
       CASE WHEN json_type(j, '$._parent') IS NOT NULL THEN TRY_CAST(j->>'$._parent' AS BIGINT)
            ELSE TRY_CAST(j->>'$._parentId' AS BIGINT) END AS _parent,
       j->>'$._table' AS _table, TRY_CAST(j->>'$._partition' AS BIGINT) AS _partition,
       CASE WHEN age_d = floor(age_d) THEN age_d::BIGINT END AS age,
       TRY_CAST(j->>'$.amount' AS DOUBLE) AS amount,
       j->>'$.country' AS country, j->>'$.organ' AS organ, j->>'$.sex' AS sex,
       j->>'$.title' AS title, j->>'$.type' AS type
FROM a
"""

SCAN_ENTITIES = """
WITH l AS (SELECT value,
                  CASE WHEN json_valid(value) THEN
                       CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
           FROM entity_lines WHERE NOT regexp_matches(value, '^\\s*$'))
SELECT CASE WHEN j IS NULL THEN value END AS _corrupt_record,
       CASE WHEN json_type(j, '$._id') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._id')::BIGINT END AS _id,
       CASE WHEN json_type(j, '$._parent') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._parent')::BIGINT END AS _parent,
       CASE WHEN json_type(j, '$._parentId') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._parentId')::BIGINT END AS _parentId,
       CASE WHEN json_type(j, '$._partition') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._partition')::BIGINT END AS _partition,
       j->>'$._table' AS _table, j->>'$.age' AS age,
       CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.amount')::DOUBLE END AS amount,
       j->>'$.comment' AS comment, j->>'$.country' AS country, j->>'$.organ' AS organ,
       j->>'$.sex' AS sex, j->>'$.title' AS title, j->>'$.type' AS type
FROM l
"""
