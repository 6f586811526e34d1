"""Reference SQL for the jobs in ``arbor.plans.changes`` (DuckDB dialect),
stated over the whole change log ``entity_stream``."""

_PARSED = """
d AS (SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, event_time, key, value
      FROM entity_stream ORDER BY kafka_partition, msg_offset),
o AS (SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN
                     CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j FROM d),
p AS (SELECT kafka_partition, msg_offset, event_time, key, value IS NULL AS deleted,
             CASE WHEN json_type(j, '$._id') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._id')::BIGINT END AS _id,
             CASE WHEN json_type(j, '$._parent') IN ('BIGINT', 'UBIGINT') THEN (j->>'$._parent')::BIGINT END AS _parent,
             j->>'$._table' AS _table,
             CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN (j->>'$.age')::BIGINT END AS age,
             CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (j->>'$.amount')::DOUBLE END AS amount,
             j->>'$.country' AS country, j->>'$.organ' AS organ, j->>'$.sex' AS sex,
             j->>'$.title' AS title, j->>'$.type' AS type
      FROM o WHERE value IS NULL OR j IS NOT NULL),
g AS (SELECT key, max(msg_offset) AS last_offset, count(*) AS versions,
             count(*) FILTER (WHERE NOT deleted) AS live FROM p GROUP BY key),
s AS (SELECT p.*, g.versions, g.live FROM p JOIN g ON p.key = g.key AND p.msg_offset = g.last_offset),
live AS (SELECT * FROM s WHERE NOT deleted)
"""

STREAM_PARSE_ENTITIES = "WITH " + _PARSED + """
SELECT kafka_partition, msg_offset, event_time, key, deleted, _id, _parent, _table, age, amount,
       country, organ, sex, title, type
FROM p
"""

STREAM_LATEST_ENTITIES = "WITH " + _PARSED + """
SELECT key, _id, _parent, _table, age, amount, country, organ, sex, title, type,
       msg_offset AS last_offset, event_time AS last_event_time, versions::BIGINT AS versions
FROM live
"""

STREAM_DELETED_ENTITIES = "WITH " + _PARSED + """
SELECT key, msg_offset AS deleted_offset, event_time AS deleted_at, live::BIGINT AS had_versions
FROM s WHERE deleted
"""

STREAM_PENDING_CHILDREN = "WITH " + _PARSED + """,
m(t, pt) AS (VALUES ('fund', 'study'), ('patient', 'study'), ('sample', 'patient'), ('tissue', 'sample'))
SELECT c.key, c._table, c._id, c._parent
FROM live c JOIN m ON c._table = m.t
WHERE c._parent IS NULL
   OR NOT EXISTS (SELECT 1 FROM live q WHERE q._table = m.pt AND q._id = c._parent)
"""

STREAM_STUDY_DOCUMENTS = "WITH " + _PARSED + """,
st AS (SELECT _id, country, type FROM live WHERE _table = 'study'),
pa AS (SELECT _id, _parent FROM live WHERE _table = 'patient'),
sa AS (SELECT pa._parent AS sid, l.organ FROM live l JOIN pa ON l._parent = pa._id
       WHERE l._table = 'sample'),
pc AS (SELECT _parent AS sid, count(*) AS n FROM pa GROUP BY 1),
sc AS (SELECT sid, count(*) AS n, list_sort(list_distinct(list(organ))) AS organs FROM sa GROUP BY 1)
SELECT st._id AS study__id, st.country AS study_country, st.type AS study_type,
       coalesce(pc.n, 0)::BIGINT AS patients_total, coalesce(sc.n, 0)::BIGINT AS samples_total,
       coalesce(sc.organs, []::VARCHAR[]) AS sample_organs
FROM st LEFT JOIN pc ON pc.sid = st._id LEFT JOIN sc ON sc.sid = st._id
"""

STREAM_ARRIVALS_PER_HOUR = """
WITH d AS (SELECT DISTINCT ON (kafka_partition, msg_offset) event_time, key, value
           FROM entity_stream ORDER BY kafka_partition, msg_offset)
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour,
       split_part(key, ':', 1) AS entity_type, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS deletions
FROM d GROUP BY 1, 2
"""

STREAM_LATE_MESSAGES = """
WITH d AS (SELECT DISTINCT ON (kafka_partition, msg_offset) kafka_partition, msg_offset, key, event_time
           FROM entity_stream ORDER BY kafka_partition, msg_offset),
w AS (SELECT *, max(event_time) OVER (PARTITION BY kafka_partition ORDER BY msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM d)
SELECT kafka_partition, msg_offset, key, event_time,
       floor((epoch_us(prior_max) - epoch_us(event_time)) / 1000000)::BIGINT AS lag_seconds
FROM w WHERE epoch_us(prior_max) - epoch_us(event_time) > 3600000000
"""
