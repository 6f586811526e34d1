"""Reference SQL for the jobs in ``arbor.plans.index_log`` (DuckDB dialect)."""

INDEX_LOAD_REPORT = """
WITH i AS (SELECT DISTINCT * FROM bulk_items),
d AS (SELECT load_id, request_id, doc_id, coalesce(bool_or(status BETWEEN 200 AND 299), false) AS ok FROM i GROUP BY ALL),
r AS (SELECT load_id, request_id, count(*) AS documents, count(*) FILTER (NOT ok) AS rejected FROM d GROUP BY ALL)
SELECT load_id, request_id, documents, coalesce(sum(strlen(body)) FILTER (attempt = 0), 0)::BIGINT AS bytes,
       count(DISTINCT attempt) FILTER (attempt > 0) AS retries, rejected
FROM i JOIN r USING (load_id, request_id) GROUP BY ALL"""

REPAIR_PATIENT_INDEX = """
WITH l AS (SELECT doc_id, arg_max(CASE WHEN action = 'index' THEN body ELSE '' END, request_id * 100 + attempt) AS b
           FROM bulk_items WHERE status BETWEEN 200 AND 299 GROUP BY 1),
h AS (SELECT doc_id, (b->>'id')::BIGINT AS id, (b->>'study_id')::BIGINT AS study_id, (b->>'age')::INT AS age, b->>'sex' AS sex FROM l WHERE b <> '')
SELECT coalesce(doc_id, p.id) AS doc_id, CASE WHEN p.id IS NULL THEN 'delete' ELSE 'index' END AS action, p.study_id, p.age, p.sex
FROM patients p FULL JOIN h ON p.id = doc_id
WHERE p.id IS NULL OR doc_id IS NULL OR (p.id, p.study_id, p.age, p.sex) IS DISTINCT FROM (h.id, h.study_id, h.age, h.sex)"""
