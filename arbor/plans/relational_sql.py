"""Reference SQL for the jobs in ``arbor.plans.relational`` (DuckDB dialect)."""

INGEST_RELATIONAL_TABLES = """
SELECT 'study' AS _table, id AS _id, NULL::BIGINT AS _parent, NULL::BIGINT AS age, country,
       NULL::VARCHAR AS organ, NULL::VARCHAR AS sex, type FROM studies
UNION ALL
SELECT 'patient', id, study_id, age::BIGINT, NULL, NULL, sex, NULL FROM patients
UNION ALL
SELECT 'sample', id, patient_id, NULL, NULL, organ, NULL, type FROM samples
"""

RELATIONAL_KEY_VIOLATIONS = """
SELECT 'patients' AS table_name, p.id, p.study_id AS parent_id,
       CASE WHEN p.study_id IS NULL THEN 'null_parent' ELSE 'missing_parent' END AS reason
FROM patients p WHERE p.study_id IS NULL OR p.study_id NOT IN (SELECT id FROM studies)
UNION ALL
SELECT 'samples', s.id, s.patient_id,
       CASE WHEN s.patient_id IS NULL THEN 'null_parent' ELSE 'missing_parent' END
FROM samples s WHERE s.patient_id IS NULL OR s.patient_id NOT IN (SELECT id FROM patients)
"""

RELATIONAL_ORGAN_FACETS_BY_COUNTRY = """
SELECT st.country AS study_country, s.organ AS sample_organ, count(*)::BIGINT AS samples,
       count(DISTINCT p.id)::BIGINT AS patients, count(DISTINCT st.id)::BIGINT AS studies
FROM samples s JOIN patients p ON s.patient_id = p.id JOIN studies st ON p.study_id = st.id
GROUP BY 1, 2
"""

RELATIONAL_FLAT_SAMPLES = """
SELECT s.id AS sample__id, s.type AS sample_type, s.organ AS sample_organ,
       p.id AS patient__id, p.age::BIGINT AS patient_age, p.sex AS patient_sex,
       st.id AS study__id, st.country AS study_country, st.type AS study_type
FROM samples s JOIN patients p ON s.patient_id = p.id JOIN studies st ON p.study_id = st.id
"""

RELATIONAL_STUDY_DOCUMENTS = """
WITH p AS (SELECT id AS pid, study_id AS sid, age::BIGINT AS age FROM patients),
sa AS (SELECT p.sid, s.type, s.organ FROM samples s JOIN p ON s.patient_id = p.pid),
sl AS (SELECT sid, list({'type': type, 'organ': organ} ORDER BY type NULLS FIRST, organ NULLS FIRST) AS lst,
              list_sort(list_distinct(list(type))) AS types FROM sa GROUP BY 1),
pc AS (SELECT sid, count(pid) AS n FROM p GROUP BY 1),
pa AS (SELECT sid, age, count(pid) AS n FROM p GROUP BY 1, 2),
ph AS (SELECT sid, list({'age': age, 'count': n} ORDER BY age NULLS FIRST) AS lst FROM pa GROUP BY 1)
SELECT st.id AS study__id, NULL::BIGINT AS study__parent, st.country AS study_country,
       st.type AS study_type,
       coalesce(sl.lst, []::STRUCT(type VARCHAR, organ VARCHAR)[]) AS sample,
       coalesce(pc.n, 0)::BIGINT AS patients_total,
       coalesce(ph.lst, []::STRUCT(age BIGINT, count BIGINT)[]) AS patients_per_age,
       coalesce(sl.types, []::VARCHAR[]) AS sample_types
FROM studies st
LEFT JOIN sl ON sl.sid = st.id LEFT JOIN pc ON pc.sid = st.id LEFT JOIN ph ON ph.sid = st.id
"""
