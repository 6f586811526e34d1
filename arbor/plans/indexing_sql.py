"""Reference SQL for the jobs in ``arbor.plans.indexing`` (DuckDB dialect)."""

INDEX_STUDY_TABLE = """
SELECT 'studies' AS index_name, id AS doc_id,
       '{' || concat_ws(',', '"id":' || id,
                        CASE WHEN country IS NOT NULL THEN '"country":' || to_json(country) END,
                        CASE WHEN type IS NOT NULL THEN '"type":' || to_json(type) END) || '}' AS body
FROM studies
"""
