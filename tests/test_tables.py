"""Jobs over the shared tables, checked against reference SQL and laws."""

import json
import os
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from arbor.plans import (changes, changes_sql, indexing, indexing_sql, landing, landing_sql,
                         orders, orders_sql, relational, relational_sql, study, study_sql,
                         synthetic, synthetic_sql)
from tests.oracle import diff

PAIRS = [
    (study.orphan_records, study_sql.ORPHAN_RECORDS),
    (study.unreachable_records_by_type, study_sql.UNREACHABLE_RECORDS_BY_TYPE),
    (study.conflicting_entity_versions, study_sql.CONFLICTING_ENTITY_VERSIONS),
    (study.repeated_record_counts, study_sql.REPEATED_RECORD_COUNTS),
    (study.unknown_type_tags, study_sql.UNKNOWN_TYPE_TAGS),
    (study.study_subtree_sizes, study_sql.STUDY_SUBTREE_SIZES),
    (study.study_search_facets, study_sql.STUDY_SEARCH_FACETS),
    (study.organ_type_matrix_per_study, study_sql.ORGAN_TYPE_MATRIX_PER_STUDY),
    (study.study_sample_chunks, study_sql.STUDY_SAMPLE_CHUNKS),
    (study.tag_root_study, study_sql.TAG_ROOT_STUDY),
    (study.export_type_tables, study_sql.EXPORT_PATIENTS),
    (study.largest_studies, study_sql.LARGEST_STUDIES),
    (study.sample_documents, study_sql.SAMPLE_DOCUMENTS),
    (study.patient_age_profile_per_study, study_sql.PATIENT_AGE_PROFILE_PER_STUDY),
    (study.patient_slice_round_trip, study_sql.SLICE_PATIENTS),
    (study.slice_patients, study_sql.SLICE_PATIENTS),
    (study.project_samples, study_sql.PROJECT_SAMPLES),
    (study.study_root_properties, study_sql.STUDY_ROOT_PROPERTIES),
    (study.samples_with_patients, study_sql.SAMPLES_WITH_PATIENTS),
    (study.tissues_with_ancestors, study_sql.TISSUES_WITH_ANCESTORS),
    (study.flat_tissues, study_sql.FLAT_TISSUES),
    (study.tissue_studies, study_sql.TISSUE_STUDIES),
    (study.samples_per_patient_organ, study_sql.SAMPLES_PER_PATIENT_ORGAN),
    (study.patient_sample_lists, study_sql.PATIENT_SAMPLE_LISTS),
    (study.tissues_per_study, study_sql.TISSUES_PER_STUDY),
    (study.samples_per_organ_per_study, study_sql.SAMPLES_PER_ORGAN_PER_STUDY),
    (study.patient_sexes_per_study, study_sql.PATIENT_SEXES_PER_STUDY),
    (study.patient_documents, study_sql.PATIENT_DOCUMENTS),
    (study.flat_sample_index, study_sql.FLAT_SAMPLES),
    (study.patients_per_study_age_index, study_sql.PATIENTS_PER_STUDY_AGE),
    (study.study_documents_json, study_sql.STUDY_DOCUMENTS),
    (study.denormalized_type_tables, study_sql.DENORMALIZED_TYPE_TABLES),
    (relational.ingest_relational_tables, relational_sql.INGEST_RELATIONAL_TABLES),
    (relational.relational_key_violations, relational_sql.RELATIONAL_KEY_VIOLATIONS),
    (relational.relational_organ_facets_by_country, relational_sql.RELATIONAL_ORGAN_FACETS_BY_COUNTRY),
    (relational.index_relational_study_documents, relational_sql.RELATIONAL_STUDY_DOCUMENTS),
    (relational.index_relational_flat_samples, relational_sql.RELATIONAL_FLAT_SAMPLES),
    (orders.nation_documents, orders_sql.NATION_DOCUMENTS),
    (orders.customers_per_nation_segment, orders_sql.CUSTOMERS_PER_NATION_SEGMENT),
    (orders.order_line_summary, orders_sql.ORDER_LINE_SUMMARY),
    (orders.orders_with_region, orders_sql.ORDERS_WITH_REGION),
    (orders.lineitem_up_to_region, orders_sql.LINEITEM_UP_TO_REGION),
    (orders.nation_supplier_customer_counts, orders_sql.NATION_SUPPLIER_CUSTOMER_COUNTS),
    (landing.json_key_kinds, landing_sql.JSON_KEY_KINDS),
    (landing.landing_file_audit, landing_sql.LANDING_FILE_AUDIT),
    (landing.repeated_landed_lines, landing_sql.REPEATED_LINES),
    (landing.ingest_entity_lines, landing_sql.INGEST_ENTITY_LINES),
    (changes.stream_parse_entities, changes_sql.STREAM_PARSE_ENTITIES),
    (changes.stream_latest_entities, changes_sql.STREAM_LATEST_ENTITIES),
    (changes.stream_deleted_entities, changes_sql.STREAM_DELETED_ENTITIES),
    (changes.stream_study_documents, changes_sql.STREAM_STUDY_DOCUMENTS),
    (changes.stream_arrivals_per_hour, changes_sql.STREAM_ARRIVALS_PER_HOUR),
    (changes.stream_late_messages, changes_sql.STREAM_LATE_MESSAGES),
    (changes.stream_pending_children, changes_sql.STREAM_PENDING_CHILDREN),
    (synthetic.generate_by_level, synthetic_sql.GENERATE_BY_LEVEL),
    (synthetic.generate_by_subtree, synthetic_sql.GENERATE_BY_SUBTREE),
    (synthetic.generate_like_tables, synthetic_sql.GENERATE_LIKE_TABLES),
    (indexing.index_study_table, indexing_sql.INDEX_STUDY_TABLE),
]


def _dirs(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_reference_sql(spark, tables, job, sql):
    assert diff(job(spark, tables), sql, tables) is None


def _duck(sql, tables):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW entity_records AS SELECT * FROM '{tables}/entity_records.parquet'")
    return con.execute(sql).fetchall()


def test_patient_estimates_within_five_percent(spark, tables):
    exact = dict(_duck("SELECT organ, count(DISTINCT _parent) FROM entity_records "
                       "WHERE _table = 'sample' AND organ IS NOT NULL GROUP BY 1", tables))
    counts = dict(_duck("SELECT organ, count(*) FROM entity_records "
                        "WHERE _table = 'sample' AND organ IS NOT NULL GROUP BY 1", tables))
    rows = study.approx_patients_per_organ(spark, tables).collect()
    assert {r.organ for r in rows} == set(exact)
    for r in rows:
        assert r.samples == counts[r.organ]
        assert abs(r.patients_estimate - exact[r.organ]) <= 0.05 * exact[r.organ]


def test_age_quartiles_within_rank_error(spark, tables):
    pairs = _duck("SELECT s.country, p.age FROM entity_records p JOIN entity_records s "
                  "ON s._table = 'study' AND p._parent = s._id WHERE p._table = 'patient'", tables)
    groups = {}
    for country, age in pairs:
        groups.setdefault(country, []).append(age)
    rows = {r.study_country: r for r in study.approx_age_quartiles_by_country(spark, tables).collect()}
    assert set(rows) == set(groups)
    for country, ages in groups.items():
        known = [a for a in ages if a is not None]
        r = rows[country]
        assert r.n == len(known)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not known:
                assert v is None
                continue
            assert v in known
            below = sum(a < v for a in known)
            at_most = sum(a <= v for a in known)
            assert below <= q * len(known) + 0.01 * len(known)
            assert at_most >= q * len(known) - 0.01 * len(known)


def test_organ_variants_normal_form(spark, tables):
    rows = study.organ_value_variants(spark, tables).collect()
    by_normal = {}
    for r in rows:
        assert r.normal == " ".join(unicodedata.normalize("NFKC", r.organ).split()).lower()
        by_normal.setdefault(r.normal, []).append(r)
    for group in by_normal.values():
        assert all(r.variants == len(group) for r in group)


def test_bulk_batch_plan_laws(spark, tables):
    rows = indexing.bulk_batch_plan(spark, tables).collect()
    ids = duckdb.connect().execute(f"SELECT id FROM '{tables}/studies.parquet'").fetchall()
    assert sorted(r.doc_id for r in rows) == sorted(i for (i,) in ids)
    for r in rows:
        assert r.batch_docs <= 10_000
        assert r.batch_bytes <= 4 * 1024 * 1024 or r.batch_docs == 1


def test_study_index_holds_one_document_per_study(spark, tables):
    docs = {r.doc_id: json.loads(r.body) for r in study.study_documents_index(spark, tables).collect()}
    ids = {i for (i,) in _duck("SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'",
                               tables)}
    assert set(docs) == ids
    assert all(d["study__id"] == k for k, d in docs.items())


def test_resumed_load_indexes_every_document_once(spark, tables, tmp_path):
    out = str(tmp_path / "load")
    first = indexing.resume_index_load(spark, tables, out_dir=out, units=4, stop_after=2)
    partial = {r.doc_id for r in first.collect()}
    done = indexing.resume_index_load(spark, tables, out_dir=out, units=4).collect()
    ids = {i for (i,) in _duck("SELECT DISTINCT _id FROM entity_records WHERE _table = 'study'",
                               tables)}
    assert partial < ids
    assert {r.doc_id for r in done} == ids
    versions = dict(_duck("SELECT _id, count(DISTINCT (country, type)) FROM entity_records "
                          "WHERE _table = 'study' GROUP BY 1", tables))
    assert all(r.entries == versions[r.doc_id] for r in done)


def test_a_load_stopped_before_recording_sends_the_same_requests_again(spark, tables, tmp_path, monkeypatch):
    out, sent = str(tmp_path / "load"), []

    def send(requests, url, limits, log):
        sent.append(sorted(entry for r in requests.collect() for entry in r.entries))
        if len(sent) == 2:
            raise RuntimeError("stopped after sending")

    monkeypatch.setattr(indexing.index_load, "send_requests", send)
    with pytest.raises(RuntimeError, match="stopped"):
        indexing.resume_index_load(spark, tables, out_dir=out, units=3, url="http://index.invalid")
    done = indexing.resume_index_load(spark, tables, out_dir=out, units=3, url="http://index.invalid").collect()
    assert len(sent) == 4 and sent[1] == sent[2]
    assert sum(r.entries for r in done) == len(sent[0]) + len(sent[1]) + len(sent[3])


def test_refresh_touches_only_changed_studies(spark, tables):
    rows = indexing.refresh_changed_study_documents(spark, tables).collect()
    ids = [r.doc_id for r in rows]
    assert len(ids) == len(set(ids))
    live = {r.study__id for r in changes.stream_study_documents(spark, tables).collect()}
    assert {r.doc_id for r in rows if r.body is not None} >= live


def test_normalized_organ_facets(spark, tables):
    pairs = _duck("WITH p AS (SELECT _id, _parent FROM entity_records WHERE _table = 'patient' "
                  "AND _parent IN (SELECT _id FROM entity_records WHERE _table = 'study')) "
                  "SELECT DISTINCT p._parent, s.organ FROM entity_records s JOIN p "
                  "ON s._parent = p._id WHERE s._table = 'sample' AND s.organ IS NOT NULL", tables)
    expected = {}
    for sid, organ in pairs:
        normal = " ".join(unicodedata.normalize("NFKC", organ).split()).lower()
        studies, variants = expected.setdefault(normal, (set(), set()))
        studies.add(sid)
        variants.add(organ)
    got = {r.normal: (r.studies, r.variants) for r in study.normalized_organ_facets(spark, tables).collect()}
    assert got == {k: (len(s), sorted(v)) for k, (s, v) in expected.items()}


def test_study_document_sizes(spark, tables):
    docs = {r.study__id: r for r in study.study_documents(spark, tables).collect()}
    sizes = study.study_document_sizes(spark, tables).collect()
    doc = study.study_documents(spark, tables)
    sent = dict(map(tuple, doc.select("study__id", F.octet_length(F.to_json(F.struct(*doc.columns)))).collect()))
    assert len(sizes) == len(study.study_documents(spark, tables).collect())
    for r in sizes:
        assert r.sample_entries == len(docs[r.study__id].sample)
        assert r.document_bytes == sent[r.study__id]
        assert r.fits_bulk_limit == (r.document_bytes < 4 * 1024 * 1024 - 100)


def test_size_of_a_document_too_large_to_build(spark, tmp_path):
    # Made-up records: every sample counts once per repeat of its patient.
    link = lambda tag, n: spark.range(n).selectExpr("1L as _id", "1L as _parent", f"'{tag}' as _table", "if(true, null, 1L) as age", "if(true, null, '') as country",
                                                   "'lung' as organ", "'x' as type")
    link("study", 1).union(link("patient", 60_000)).union(link("sample", 50_000)).write.parquet(f"{tmp_path}/entity_records.parquet")
    (r,) = study.study_document_sizes(spark, str(tmp_path)).collect()
    assert r.sample_entries == 3_000_000_000 and not r.fits_bulk_limit
    assert 0 < r.document_bytes - r.sample_entries * len('{"type":"x","organ":"lung"},') < 200
