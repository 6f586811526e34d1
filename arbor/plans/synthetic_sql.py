"""Reference SQL for the generators (DuckDB dialect, default seed 1).

An attribute is the value at position ``md5(seed:type:field:id)[0:8] mod n``
of its list; the number of studies is the row count of ``studies``.
"""

_LEVELS = """
WITH n AS (SELECT count(*) AS n FROM studies),
st AS (SELECT unnest(range(0, (SELECT n FROM n))) AS i),
pa AS (SELECT unnest(range(0, (SELECT n FROM n) * 100)) AS i),
sa AS (SELECT unnest(range(0, (SELECT n FROM n) * 10000)) AS i),
rows AS (
  SELECT 'study' AS _table, i AS _id, NULL::BIGINT AS _parent,
         ['UK', 'US', 'Germany', 'Japan', 'Russia'][1 + ('0x' || substr(md5('1:study:country:' || i), 1, 8))::BIGINT % 5] AS country,
         ['clinical', 'other'][1 + ('0x' || substr(md5('1:study:type:' || i), 1, 8))::BIGINT % 2] AS type,
         NULL::BIGINT AS age, NULL::VARCHAR AS sex, NULL::VARCHAR AS organ, i AS _partition
  FROM st
  UNION ALL
  SELECT 'patient', i, i // 100, NULL, NULL,
         ('0x' || substr(md5('1:patient:age:' || i), 1, 8))::BIGINT % 80,
         ['male', 'female'][1 + ('0x' || substr(md5('1:patient:sex:' || i), 1, 8))::BIGINT % 2],
         NULL, i // 100
  FROM pa
  UNION ALL
  SELECT 'sample', i, i // 100, NULL,
         ['Type_1', 'Type_2', 'Type_3'][1 + ('0x' || substr(md5('1:sample:type:' || i), 1, 8))::BIGINT % 3],
         NULL, NULL,
         ['Liver', 'Lung', 'Heart', 'Brain'][1 + ('0x' || substr(md5('1:sample:organ:' || i), 1, 8))::BIGINT % 4],
         i // 10000
  FROM sa)
"""

GENERATE_BY_LEVEL = _LEVELS + """
SELECT _table, _id, _parent, country, type, age, sex, organ FROM rows
"""

GENERATE_BY_SUBTREE = _LEVELS + """
SELECT _table, _id, _parent, country, type, age, sex, organ, _partition FROM rows
"""

# Shape and value lists of the tables themselves.
GENERATE_LIKE_TABLES = """
WITH st AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS _id FROM studies),
pa AS (SELECT p.id, st._id AS _parent, row_number() OVER (ORDER BY st._id, p.id) - 1 AS _id FROM patients p JOIN st ON p.study_id = st.id),
sa AS (SELECT pa._id AS _parent, row_number() OVER (ORDER BY pa._id, s.id) - 1 AS _id FROM samples s JOIN pa ON s.patient_id = pa.id),
l_study_country AS (SELECT list(DISTINCT country::VARCHAR ORDER BY country::VARCHAR) AS v FROM studies WHERE country IS NOT NULL),
l_study_type AS (SELECT list(DISTINCT type::VARCHAR ORDER BY type::VARCHAR) AS v FROM studies WHERE type IS NOT NULL),
l_patient_age AS (SELECT list(DISTINCT age::VARCHAR ORDER BY age::VARCHAR) AS v FROM patients WHERE age IS NOT NULL),
l_patient_sex AS (SELECT list(DISTINCT sex::VARCHAR ORDER BY sex::VARCHAR) AS v FROM patients WHERE sex IS NOT NULL),
l_sample_type AS (SELECT list(DISTINCT type::VARCHAR ORDER BY type::VARCHAR) AS v FROM samples WHERE type IS NOT NULL),
l_sample_organ AS (SELECT list(DISTINCT organ::VARCHAR ORDER BY organ::VARCHAR) AS v FROM samples WHERE organ IS NOT NULL)
SELECT 'study' AS _table, _id, NULL::BIGINT AS _parent,
       (SELECT v FROM l_study_country)[1 + ('0x' || substr(md5('1:study:country:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_study_country)] AS country,
       (SELECT v FROM l_study_type)[1 + ('0x' || substr(md5('1:study:type:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_study_type)] AS type,
       NULL::BIGINT AS age, NULL::VARCHAR AS sex, NULL::VARCHAR AS organ
FROM st
UNION ALL
SELECT 'patient', _id, _parent, NULL, NULL,
       (SELECT v FROM l_patient_age)[1 + ('0x' || substr(md5('1:patient:age:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_patient_age)]::BIGINT,
       (SELECT v FROM l_patient_sex)[1 + ('0x' || substr(md5('1:patient:sex:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_patient_sex)], NULL
FROM pa
UNION ALL
SELECT 'sample', _id, _parent, NULL,
       (SELECT v FROM l_sample_type)[1 + ('0x' || substr(md5('1:sample:type:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_sample_type)], NULL, NULL,
       (SELECT v FROM l_sample_organ)[1 + ('0x' || substr(md5('1:sample:organ:' || _id), 1, 8))::BIGINT % (SELECT len(v) FROM l_sample_organ)]
FROM sa
"""
