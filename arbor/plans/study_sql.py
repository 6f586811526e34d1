"""Reference SQL for the jobs in ``arbor.plans.study``.

Each constant states, in plain SQL over the table ``entity_records`` (and,
where named, ``studies``, ``patients``, ``samples``), what the job of the same
name returns. The statements are written for DuckDB and serve as independent
checks of the DataFrame plans; they are not used to compute anything.
"""

ORPHAN_RECORDS = """
WITH m(t, p) AS (VALUES ('fund', 'study'), ('patient', 'study'), ('sample', 'patient'),
                        ('tissue', 'sample'))
SELECT r._table, r._id, r._parent,
       CASE WHEN r._parent IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS reason
FROM entity_records r JOIN m ON r._table = m.t
WHERE r._parent IS NULL
   OR NOT EXISTS (SELECT 1 FROM entity_records q WHERE q._table = m.p AND q._id = r._parent)
"""

UNREACHABLE_RECORDS_BY_TYPE = """
WITH s AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'),
p AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'patient' AND _parent IN (SELECT _id FROM s)),
sa AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'sample' AND _parent IN (SELECT _id FROM p)),
c AS (
  SELECT 'study' AS type_name, count(*) AS records, count(*) AS reachable
  FROM entity_records WHERE _table = 'study'
  UNION ALL
  SELECT 'fund', count(*), count(*) FILTER (WHERE _parent IN (SELECT _id FROM s))
  FROM entity_records WHERE _table = 'fund'
  UNION ALL
  SELECT 'patient', count(*), count(*) FILTER (WHERE _parent IN (SELECT _id FROM s))
  FROM entity_records WHERE _table = 'patient'
  UNION ALL
  SELECT 'sample', count(*), count(*) FILTER (WHERE _parent IN (SELECT _id FROM p))
  FROM entity_records WHERE _table = 'sample'
  UNION ALL
  SELECT 'tissue', count(*), count(*) FILTER (WHERE _parent IN (SELECT _id FROM sa))
  FROM entity_records WHERE _table = 'tissue')
SELECT type_name, records::BIGINT AS records, reachable::BIGINT AS reachable,
       (records - reachable)::BIGINT AS unreachable
FROM c
"""

CONFLICTING_ENTITY_VERSIONS = """
WITH d AS (SELECT _table, _id, count(*) AS n FROM entity_records
           GROUP BY _table, _id, _parent, age, amount, country, organ, sex, title, type)
SELECT _table, _id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS versions
FROM d GROUP BY _table, _id HAVING count(*) >= 2
"""

REPEATED_RECORD_COUNTS = """
WITH d AS (SELECT _table, count(*) AS n FROM entity_records
           GROUP BY _table, _id, _parent, age, amount, country, organ, sex, title, type)
SELECT _table, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS repeats
FROM d GROUP BY _table
"""

UNKNOWN_TYPE_TAGS = """
SELECT _table, count(*)::BIGINT AS rows,
       CASE WHEN lower(regexp_replace(_table, '^\\s+|\\s+$', '', 'g'))
                 IN ('study', 'fund', 'patient', 'sample', 'tissue')
            THEN lower(regexp_replace(_table, '^\\s+|\\s+$', '', 'g')) END AS suggested
FROM entity_records
WHERE _table NOT IN ('study', 'fund', 'patient', 'sample', 'tissue')
GROUP BY _table
"""

STUDY_SUBTREE_SIZES = """
WITH p AS (SELECT _id AS pid, _parent AS sid FROM entity_records WHERE _table = 'patient'),
sa AS (SELECT _id AS said, _parent AS pid FROM entity_records WHERE _table = 'sample'),
f AS (SELECT _parent AS sid, count(*) AS n, sum(amount) AS amt
      FROM entity_records WHERE _table = 'fund' GROUP BY 1),
pc AS (SELECT sid, count(*) AS n FROM p GROUP BY 1),
sc AS (SELECT p.sid, count(*) AS n FROM sa JOIN p ON sa.pid = p.pid GROUP BY 1),
tc AS (SELECT p.sid, count(*) AS n FROM entity_records t JOIN sa ON t._parent = sa.said
       JOIN p ON sa.pid = p.pid WHERE t._table = 'tissue' GROUP BY 1)
SELECT st._id AS study__id, coalesce(f.n, 0)::BIGINT AS funds_total,
       coalesce(pc.n, 0)::BIGINT AS patients_total, coalesce(sc.n, 0)::BIGINT AS samples_total,
       coalesce(tc.n, 0)::BIGINT AS tissues_total, f.amt AS fund_amount_total
FROM entity_records st
LEFT JOIN f ON f.sid = st._id LEFT JOIN pc ON pc.sid = st._id
LEFT JOIN sc ON sc.sid = st._id LEFT JOIN tc ON tc.sid = st._id
WHERE st._table = 'study'
"""

STUDY_SEARCH_FACETS = """
WITH s AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'),
p AS (SELECT _id AS pid, _parent AS sid, sex FROM entity_records
      WHERE _table = 'patient' AND _parent IN (SELECT _id FROM s)),
sa AS (SELECT r._id AS said, p.sid, r.organ, r.type FROM entity_records r JOIN p ON r._parent = p.pid
       WHERE r._table = 'sample'),
ti AS (SELECT sa.sid, r.type FROM entity_records r JOIN sa ON r._parent = sa.said
       WHERE r._table = 'tissue'),
f AS (
  SELECT 'study_country' AS facet, country AS value, _id AS sid FROM entity_records WHERE _table = 'study'
  UNION ALL SELECT 'study_type', type, _id FROM entity_records WHERE _table = 'study'
  UNION ALL SELECT 'sample_organ', organ, sid FROM sa
  UNION ALL SELECT 'sample_type', type, sid FROM sa
  UNION ALL SELECT 'tissue_type', type, sid FROM ti
  UNION ALL SELECT 'patient_sex', sex, sid FROM p)
SELECT facet, value, count(DISTINCT sid)::BIGINT AS studies
FROM f WHERE value IS NOT NULL GROUP BY 1, 2
"""

ORGAN_TYPE_MATRIX_PER_STUDY = """
WITH p AS (SELECT _id AS pid, _parent AS sid FROM entity_records
           WHERE _table = 'patient'
             AND _parent IN (SELECT _id FROM entity_records WHERE _table = 'study'))
SELECT p.sid AS study__id, r.organ AS sample_organ, r.type AS sample_type, count(*)::BIGINT AS samples
FROM entity_records r JOIN p ON r._parent = p.pid
WHERE r._table = 'sample'
GROUP BY 1, 2, 3
"""

STUDY_SAMPLE_CHUNKS = """
WITH p AS (SELECT _id AS pid, _parent AS sid FROM entity_records
           WHERE _table = 'patient'
             AND _parent IN (SELECT _id FROM entity_records WHERE _table = 'study')),
l AS (SELECT p.sid, r._id, r.organ, r.type,
             row_number() OVER (PARTITION BY p.sid ORDER BY r._id NULLS FIRST,
                                r.organ NULLS FIRST, r.type NULLS FIRST) - 1 AS pos
      FROM entity_records r JOIN p ON r._parent = p.pid WHERE r._table = 'sample')
SELECT sid AS study__id, (pos // 10000)::INTEGER AS chunk,
       list({'_id': _id, 'organ': organ, 'type': type}
            ORDER BY _id NULLS FIRST, organ NULLS FIRST, type NULLS FIRST) AS samples
FROM l GROUP BY 1, 2
"""

LARGEST_STUDIES = """
WITH s AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'),
p AS (SELECT _id AS pid, _parent AS sid FROM entity_records WHERE _table = 'patient'),
pc AS (SELECT sid, count(*) AS n FROM p GROUP BY 1),
sc AS (SELECT p.sid, count(*) AS n FROM entity_records r JOIN p ON r._parent = p.pid
       WHERE r._table = 'sample' GROUP BY 1),
t AS (SELECT s._id AS study__id, coalesce(sc.n, 0)::BIGINT AS samples,
             coalesce(pc.n, 0)::BIGINT AS patients
      FROM s LEFT JOIN sc ON sc.sid = s._id LEFT JOIN pc ON pc.sid = s._id)
SELECT (row_number() OVER (ORDER BY samples DESC, study__id))::INTEGER AS rank,
       study__id, samples, patients
FROM t ORDER BY samples DESC, study__id LIMIT 20
"""

SAMPLE_DOCUMENTS = """
WITH t AS (SELECT _parent AS said, list_sort(list_distinct(list(type))) AS types, count(*) AS n
           FROM entity_records WHERE _table = 'tissue' AND _parent IS NOT NULL GROUP BY 1)
SELECT sa._id AS sample__id, sa.organ AS sample_organ, sa.type AS sample_type,
       p._id AS patient__id, p.age AS patient_age, p.sex AS patient_sex,
       st._id AS study__id, st.country AS study_country, st.type AS study_type,
       coalesce(t.types, []::VARCHAR[]) AS tissue_types, coalesce(t.n, 0)::BIGINT AS tissues_total
FROM entity_records sa
JOIN entity_records p ON p._table = 'patient' AND sa._parent = p._id
JOIN entity_records st ON st._table = 'study' AND p._parent = st._id
LEFT JOIN t ON t.said = sa._id
WHERE sa._table = 'sample'
"""

PATIENT_AGE_PROFILE_PER_STUDY = """
WITH s AS (SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'),
a AS (SELECT _parent AS sid, count(*) AS n, count(age) AS k, min(age) AS mn, max(age) AS mx,
             avg(age) AS av
      FROM entity_records WHERE _table = 'patient' GROUP BY 1)
SELECT s._id AS study__id, coalesce(n, 0)::BIGINT AS patients, coalesce(k, 0)::BIGINT AS known_ages,
       mn AS min_age, mx AS max_age, av AS mean_age
FROM s LEFT JOIN a ON a.sid = s._id
"""

SLICE_PATIENTS = """
SELECT _id AS patient__id, _parent AS patient__parent, age AS patient_age, sex AS patient_sex
FROM entity_records WHERE _table = 'patient'
"""

PROJECT_SAMPLES = """
SELECT _parent AS sample__parent, _id AS sample__id, _table AS sample__table,
       organ AS sample_organ, type AS sample_type
FROM entity_records WHERE _table = 'sample'
"""

STUDY_ROOT_PROPERTIES = """
SELECT _id AS study__id, _parent AS study__parent, country AS study_country, title AS study_title
FROM entity_records WHERE _table = 'study'
"""

SAMPLES_WITH_PATIENTS = """
SELECT s._parent AS sample__parent, s._id AS sample__id, s._table AS sample__table,
       s.organ AS sample_organ, s.type AS sample_type,
       p._parent AS patient__parent, p._id AS patient__id, p._table AS patient__table,
       p.age AS patient_age, p.sex AS patient_sex
FROM entity_records s JOIN entity_records p ON p._table = 'patient' AND s._parent = p._id
WHERE s._table = 'sample'
"""

TISSUES_WITH_ANCESTORS = """
SELECT t._parent AS tissue__parent, t._id AS tissue__id, t._table AS tissue__table, t.type AS tissue_type,
       s._parent AS sample__parent, s._id AS sample__id, s._table AS sample__table,
       s.organ AS sample_organ, s.type AS sample_type,
       p._parent AS patient__parent, p._id AS patient__id, p._table AS patient__table,
       p.age AS patient_age, p.sex AS patient_sex,
       st._parent AS study__parent, st._id AS study__id, st._table AS study__table,
       st.country AS study_country, st.title AS study_title, st.type AS study_type
FROM entity_records t
JOIN entity_records s ON s._table = 'sample' AND t._parent = s._id
JOIN entity_records p ON p._table = 'patient' AND s._parent = p._id
JOIN entity_records st ON st._table = 'study' AND p._parent = st._id
WHERE t._table = 'tissue'
"""

FLAT_TISSUES = """
SELECT t._id AS tissue__id, t.type AS tissue_type, s._id AS sample__id, s.organ AS sample_organ,
       s.type AS sample_type, p._id AS patient__id, p.age AS patient_age, p.sex AS patient_sex,
       st._id AS study__id, st.country AS study_country, st.type AS study_type
FROM entity_records t
JOIN entity_records s ON s._table = 'sample' AND t._parent = s._id
JOIN entity_records p ON p._table = 'patient' AND s._parent = p._id
JOIN entity_records st ON st._table = 'study' AND p._parent = st._id
WHERE t._table = 'tissue'
"""

TISSUE_STUDIES = """
SELECT t._id AS tissue__id, p._parent AS study__id
FROM entity_records t
JOIN entity_records s ON s._table = 'sample' AND t._parent = s._id
JOIN entity_records p ON p._table = 'patient' AND s._parent = p._id
WHERE t._table = 'tissue'
"""

SAMPLES_PER_PATIENT_ORGAN = """
SELECT p._id AS patient__id, s.organ AS sample_organ, count(*)::BIGINT AS samples_per_organ
FROM entity_records s JOIN entity_records p ON p._table = 'patient' AND s._parent = p._id
WHERE s._table = 'sample'
GROUP BY 1, 2
"""

PATIENTS_PER_STUDY_AGE = """
SELECT st._id AS study__id, p.age AS patient_age, count(*)::BIGINT AS patients_per_age
FROM entity_records p JOIN entity_records st ON st._table = 'study' AND p._parent = st._id
WHERE p._table = 'patient'
GROUP BY 1, 2
"""

PATIENT_SAMPLE_LISTS = """
WITH l AS (SELECT _parent AS pid,
                  list({'organ': organ, 'type': type} ORDER BY organ NULLS FIRST, type NULLS FIRST) AS lst
           FROM entity_records WHERE _table = 'sample' GROUP BY 1)
SELECT p._id AS patient__id, p._parent AS patient__parent,
       coalesce(l.lst, []::STRUCT(organ VARCHAR, type VARCHAR)[]) AS sample
FROM entity_records p LEFT JOIN l ON l.pid = p._id
WHERE p._table = 'patient'
"""

TISSUES_PER_STUDY = """
WITH p AS (SELECT _id AS pid, _parent AS sid FROM entity_records WHERE _table = 'patient'),
sa AS (SELECT r._id AS said, p.sid FROM entity_records r JOIN p ON r._parent = p.pid
       WHERE r._table = 'sample'),
tc AS (SELECT sa.sid, count(t._id) AS n FROM entity_records t JOIN sa ON t._parent = sa.said
       WHERE t._table = 'tissue' GROUP BY 1)
SELECT s._id AS study__id, s._parent AS study__parent, coalesce(tc.n, 0)::BIGINT AS tissues_total
FROM entity_records s LEFT JOIN tc ON tc.sid = s._id
WHERE s._table = 'study'
"""

SAMPLES_PER_ORGAN_PER_STUDY = """
WITH p AS (SELECT _id AS pid, _parent AS sid FROM entity_records WHERE _table = 'patient'),
c AS (SELECT p.sid, r.organ, count(r._id) AS n FROM entity_records r JOIN p ON r._parent = p.pid
      WHERE r._table = 'sample' GROUP BY 1, 2),
h AS (SELECT sid, list({'organ': organ, 'count': n} ORDER BY organ NULLS FIRST) AS lst
      FROM c GROUP BY 1)
SELECT s._id AS study__id, s._parent AS study__parent,
       coalesce(h.lst, []::STRUCT(organ VARCHAR, count BIGINT)[]) AS samples_per_organ
FROM entity_records s LEFT JOIN h ON h.sid = s._id
WHERE s._table = 'study'
"""

PATIENT_SEXES_PER_STUDY = """
WITH v AS (SELECT _parent AS sid, list_sort(list_distinct(list(sex))) AS sexes
           FROM entity_records WHERE _table = 'patient' GROUP BY 1)
SELECT s._id AS study__id, s._parent AS study__parent,
       coalesce(v.sexes, []::VARCHAR[]) AS patient_sexes
FROM entity_records s LEFT JOIN v ON v.sid = s._id
WHERE s._table = 'study'
"""

PATIENT_DOCUMENTS = """
WITH sa AS (SELECT _id AS said, _parent AS pid, organ FROM entity_records WHERE _table = 'sample'),
tl AS (SELECT sa.pid, list({'type': t.type} ORDER BY t.type NULLS FIRST) AS lst,
              list_sort(list_distinct(list(t.type))) AS types
       FROM entity_records t JOIN sa ON t._parent = sa.said WHERE t._table = 'tissue' GROUP BY 1),
sc AS (SELECT pid, count(said) AS n FROM sa GROUP BY 1),
so AS (SELECT pid, organ, count(said) AS n FROM sa GROUP BY 1, 2),
sh AS (SELECT pid, list({'organ': organ, 'count': n} ORDER BY organ NULLS FIRST) AS lst
       FROM so GROUP BY 1)
SELECT p._id AS patient__id, p._parent AS patient__parent, p.age AS patient_age, p.sex AS patient_sex,
       coalesce(tl.lst, []::STRUCT(type VARCHAR)[]) AS tissue,
       coalesce(sc.n, 0)::BIGINT AS samples_total,
       coalesce(sh.lst, []::STRUCT(organ VARCHAR, count BIGINT)[]) AS samples_per_organ,
       coalesce(tl.types, []::VARCHAR[]) AS tissue_types
FROM entity_records p
LEFT JOIN tl ON tl.pid = p._id LEFT JOIN sc ON sc.pid = p._id LEFT JOIN sh ON sh.pid = p._id
WHERE p._table = 'patient'
"""

STUDY_DOCUMENTS = """
WITH p AS (SELECT _id AS pid, _parent AS sid, age FROM entity_records WHERE _table = 'patient'),
sa AS (SELECT p.sid, r.type, r.organ FROM entity_records r JOIN p ON r._parent = p.pid
       WHERE r._table = 'sample'),
sl AS (SELECT sid, list({'type': type, 'organ': organ} ORDER BY type NULLS FIRST, organ NULLS FIRST) AS lst,
              list_sort(list_distinct(list(type))) AS types
       FROM sa GROUP BY 1),
pc AS (SELECT sid, count(pid) AS n FROM p GROUP BY 1),
pa AS (SELECT sid, age, count(pid) AS n FROM p GROUP BY 1, 2),
ph AS (SELECT sid, list({'age': age, 'count': n} ORDER BY age NULLS FIRST) AS lst FROM pa GROUP BY 1)
SELECT s._id AS study__id, s._parent AS study__parent, s.country AS study_country, s.type AS study_type,
       coalesce(sl.lst, []::STRUCT(type VARCHAR, organ VARCHAR)[]) AS sample,
       coalesce(pc.n, 0)::BIGINT AS patients_total,
       coalesce(ph.lst, []::STRUCT(age BIGINT, count BIGINT)[]) AS patients_per_age,
       coalesce(sl.types, []::VARCHAR[]) AS sample_types
FROM entity_records s
LEFT JOIN sl ON sl.sid = s._id LEFT JOIN pc ON pc.sid = s._id LEFT JOIN ph ON ph.sid = s._id
WHERE s._table = 'study'
"""

EXPORT_PATIENTS = """
SELECT DISTINCT _id AS id, _parent AS study_id, age, sex FROM entity_records WHERE _table = 'patient'
"""

FLAT_SAMPLES = """
SELECT sa._id AS sample__id, sa.type AS sample_type, sa.organ AS sample_organ,
       p._id AS patient__id, p.age AS patient_age, p.sex AS patient_sex,
       st._id AS study__id, st.country AS study_country, st.type AS study_type
FROM entity_records sa
JOIN entity_records p ON p._table = 'patient' AND sa._parent = p._id
JOIN entity_records st ON st._table = 'study' AND p._parent = st._id
WHERE sa._table = 'sample'
"""

TAG_ROOT_STUDY = """
WITH st AS (SELECT _id FROM entity_records WHERE _table = 'study'),
p AS (SELECT r._id, st._id AS sid FROM entity_records r JOIN st ON r._parent = st._id
      WHERE r._table = 'patient'),
sa AS (SELECT r._id, p.sid FROM entity_records r JOIN p ON r._parent = p._id WHERE r._table = 'sample')
SELECT 'study' AS _table, _id, _id AS study__id FROM st
UNION ALL SELECT 'fund', r._id, st._id FROM entity_records r JOIN st ON r._parent = st._id
          WHERE r._table = 'fund'
UNION ALL SELECT 'patient', _id, sid FROM p
UNION ALL SELECT 'sample', _id, sid FROM sa
UNION ALL SELECT 'tissue', r._id, sa.sid FROM entity_records r JOIN sa ON r._parent = sa._id
          WHERE r._table = 'tissue'
"""

DENORMALIZED_TYPE_TABLES = """
WITH st AS (SELECT _id FROM entity_records WHERE _table = 'study'),
p AS (SELECT r._id FROM entity_records r JOIN st ON r._parent = st._id WHERE r._table = 'patient'),
sa AS (SELECT r._id FROM entity_records r JOIN p ON r._parent = p._id WHERE r._table = 'sample')
SELECT 'study' AS type_name, count(*)::BIGINT AS rows FROM st
UNION ALL SELECT 'fund', count(*) FROM entity_records r JOIN st ON r._parent = st._id
          WHERE r._table = 'fund'
UNION ALL SELECT 'patient', count(*) FROM p
UNION ALL SELECT 'sample', count(*) FROM sa
UNION ALL SELECT 'tissue', count(*) FROM entity_records r JOIN sa ON r._parent = sa._id
          WHERE r._table = 'tissue'
"""
