"""Reference SQL for the jobs in ``arbor.plans.change_log`` (DuckDB dialect)."""

_LATEST = """
latest AS (
  SELECT regexp_extract(key, '^(.*):(-?[0-9]+)$', 1) AS t, regexp_extract(key, '^(.*):(-?[0-9]+)$', 2)::BIGINT AS i,
         arg_max(coalesce(value, ''), msg_offset) AS v, max(msg_offset) AS o, arg_max(event_time, msg_offset) AS happened
  FROM entity_changes WHERE value IS NULL OR CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
  GROUP BY ALL)"""

_AFTER = _LATEST + """,
updated AS (
  SELECT r.* FROM entity_records r WHERE NOT EXISTS (SELECT 1 FROM latest WHERE t = r._table AND i = r._id)
  UNION ALL
  SELECT (v->>'_id')::BIGINT, (v->>'_parent')::BIGINT, v->>'_table', (v->>'age')::BIGINT, (v->>'amount')::DOUBLE,
         v->>'country', v->>'organ', v->>'sex', v->>'title', v->>'type' FROM latest WHERE v <> '')"""

APPLY_ENTITY_CHANGES = f"WITH {_AFTER[1:]} SELECT * FROM updated"


def _members(name: str, table: str) -> str:
    return f"""
{name} AS (
  WITH s AS (SELECT DISTINCT _id AS study FROM {table} WHERE _table = 'study'),
  f AS (SELECT DISTINCT r._id, study FROM {table} r JOIN s ON r._parent = study WHERE r._table = 'fund'),
  p AS (SELECT DISTINCT r._id, study FROM {table} r JOIN s ON r._parent = study WHERE r._table = 'patient'),
  a AS (SELECT DISTINCT r._id, study FROM {table} r JOIN p ON r._parent = p._id WHERE r._table = 'sample'),
  t AS (SELECT DISTINCT r._id, study FROM {table} r JOIN a ON r._parent = a._id WHERE r._table = 'tissue')
  SELECT 'study' AS t, study AS i, study FROM s UNION ALL SELECT 'fund', * FROM f UNION ALL SELECT 'patient', * FROM p
  UNION ALL SELECT 'sample', * FROM a UNION ALL SELECT 'tissue', * FROM t)"""


STUDY_CHANGE_REPORT = f"""WITH {_AFTER[1:]},{_members('was', 'entity_records')},{_members('now', 'updated')},
old AS (SELECT _table AS t, _id AS i, list_sort(list(DISTINCT r::VARCHAR)) AS rows FROM entity_records r GROUP BY ALL),
new AS (SELECT _table AS t, _id AS i, list_sort(list(DISTINCT r::VARCHAR)) AS rows FROM updated r GROUP BY ALL)
SELECT study AS study__id, count(*) FILTER (was.i IS NULL) AS gained, count(*) FILTER (now.i IS NULL) AS lost,
       count(*) FILTER (was.i IS NOT NULL AND now.i IS NOT NULL AND old.rows <> new.rows) AS changed
FROM was FULL JOIN now USING (t, i, study) LEFT JOIN old USING (t, i) LEFT JOIN new USING (t, i)
GROUP BY ALL HAVING gained + lost + changed > 0"""

STUDY_DOCUMENT_DELETES = f"""WITH {_LATEST[1:]}
SELECT i AS doc_id, o AS deleted_offset, happened AS deleted_at FROM latest
WHERE t = 'study' AND v = '' AND i IN (SELECT _id FROM entity_records WHERE _table = 'study')"""
