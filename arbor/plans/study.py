"""Jobs over the mixed entity table of the study search use case.

Each job takes a session and a warehouse folder holding ``entity_records``
(one record per row, all types mixed, tagged by ``_table``) and returns a
lazy DataFrame. Jobs that write take an output folder; without one they
write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.functions.rows import expand_counts
from arbor.functions.text import normalize_facet_value
from arbor.model import STUDY_MODEL
from arbor.operators import chunks, documents, hierarchy, quality, rollup
from arbor.operators.documents import DocumentSpec, SuccessorAggregate, SuccessorProperties
from arbor.operators.hierarchy import col
from arbor.plans.spec_jobs import run_description
from arbor.sinks import index_load, json_lines
from arbor.sinks.batch_plan import action_line
from arbor.sinks.bulk import BulkLimits
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir

M = STUDY_MODEL


def records(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return read_table(spark, warehouse_dir, "entity_records")


# The example job description of the search use case: a study → patient →
# sample tree, and one document per study with its own country and type, the
# type and organ of every linked sample, a patient count, patients per age
# and the set of sample types.
EXAMPLE_DESCRIPTION = {
    "model_tree": {"nodes": [
        {"name": "study", "children": ["patient"], "idField": "_id", "parentIdField": "_parent"},
        {"name": "patient", "children": ["sample"], "idField": "_id", "parentIdField": "_parent"},
        {"name": "sample", "children": [], "idField": "_id", "parentIdField": "_parent"},
    ]},
    "transformer": {
        "name": "study_documents",
        "output": "json",
        "root": "study",
        "root_facts": {
            "has_properties": [{"name": "country"}, {"name": "type"}],
            "has_successors_with_properties": [
                {"successor_type": "sample", "names": ["type", "organ"]}],
            "aggregates_successors": [
                {"successor_type": "patient", "funcs": ["count(_id)"],
                 "export_name": "patients_total"},
                {"successor_type": "patient", "funcs": ["groupBy(age)", "count(_id)"],
                 "export_name": "patients_per_age"},
                {"successor_type": "sample", "funcs": ["set(type)"], "export_name": "sample_types"},
            ],
        },
    },
}

STUDY_DOCUMENT_SPEC = DocumentSpec.from_dict(EXAMPLE_DESCRIPTION["transformer"])


# --- data quality -------------------------------------------------------------

def orphan_records(spark, warehouse_dir):
    """Records whose parent link is null or names no record of the parent type."""
    return quality.orphan_records(records(spark, warehouse_dir), M)


def unreachable_records_by_type(spark, warehouse_dir):
    """Per type, records that do and do not reach a study through their parents."""
    return quality.reachability_by_type(records(spark, warehouse_dir), M)


def conflicting_entity_versions(spark, warehouse_dir):
    """Entities given by several different rows."""
    return quality.conflicting_versions(records(spark, warehouse_dir), M)


def repeated_record_counts(spark, warehouse_dir):
    """Rows, distinct rows and exact repeats per type tag."""
    return quality.repeated_record_counts(records(spark, warehouse_dir), M)


def unknown_type_tags(spark, warehouse_dir):
    """Type tags outside the model, with the model type they resemble."""
    return quality.unknown_type_tags(records(spark, warehouse_dir), M)


def organ_value_variants(spark, warehouse_dir):
    """Raw sample organ values grouped under their normal facet value."""
    return quality.value_variants(records(spark, warehouse_dir), M, "sample", "organ")


# --- slices and joins ----------------------------------------------------------

def slice_patients(spark, warehouse_dir):
    """Patient records with their id, parent, age and sex, prefixed."""
    return hierarchy.slice_type(records(spark, warehouse_dir), "patient",
                                ["_id", "_parent", "age", "sex"])


def project_samples(spark, warehouse_dir):
    """The sample node: its link columns and fields, prefixed."""
    return hierarchy.project_node(records(spark, warehouse_dir), M, "sample")


def study_root_properties(spark, warehouse_dir):
    """Study records narrowed to id, parent id, country and title."""
    return documents.root_properties(records(spark, warehouse_dir), M, "study",
                                     ["country", "title"])


def samples_with_patients(spark, warehouse_dir):
    """Each sample row widened with its patient's columns."""
    r = records(spark, warehouse_dir)
    return hierarchy.join_parent(hierarchy.project_node(r, M, "sample"),
                                 hierarchy.project_node(r, M, "patient"), "sample", "patient", M)


def tissues_with_ancestors(spark, warehouse_dir):
    """Tissue rows widened with sample, patient and study columns."""
    return hierarchy.denormalize_tree(records(spark, warehouse_dir), M, "tissue")


TISSUE_LEAF_FIELDS = {"tissue": ("type",), "sample": ("organ", "type"),
                      "patient": ("age", "sex"), "study": ("country", "type")}


def flat_tissues(spark, warehouse_dir):
    """One flat row per tissue and ancestor chain, without link columns."""
    return hierarchy.flatten_leaves(records(spark, warehouse_dir), M, "tissue", TISSUE_LEAF_FIELDS)


def tissue_studies(spark, warehouse_dir):
    """Each tissue labelled with the id of its study."""
    return hierarchy.resolve_ancestor(records(spark, warehouse_dir), M, "tissue", "study")


def tag_root_study(spark, warehouse_dir, out_dir: str | None = None, buckets: int = 64):
    """Every record tagged with its study id, written hash-partitioned by study."""
    tagged = hierarchy.tag_root(records(spark, warehouse_dir), M)
    out_dir = out_dir or new_run_dir(spark, "tag_root_study")
    bucket = F.pmod(F.xxhash64("study__id"), F.lit(buckets)).alias("study_bucket")
    (tagged.select("*", bucket).hint("rebalance", "study_bucket")  # may split the bucket of a large study
     .write.mode("errorifexists").partitionBy("study_bucket").parquet(out_dir))
    return spark.read.parquet(out_dir).select("_table", "_id", "study__id")


# --- roll-ups ------------------------------------------------------------------

def samples_per_patient_organ(spark, warehouse_dir):
    """Samples per patient and organ, as flat rows."""
    return rollup.count_by_ancestor(records(spark, warehouse_dir), M, "patient", "sample",
                                    "organ", None, "samples_per_organ")


def patient_sample_lists(spark, warehouse_dir):
    """Per patient, the organ and type of every linked sample."""
    spec = DocumentSpec(root="patient",
                        successor_properties=(SuccessorProperties("sample", ("organ", "type")),))
    return documents.build_documents(records(spark, warehouse_dir), M, spec)


def tissues_per_study(spark, warehouse_dir):
    """Per study record, the number of linked tissues."""
    spec = DocumentSpec(root="study", aggregates=(
        SuccessorAggregate("tissue", ("count(_id)",), "tissues_total"),))
    return documents.build_documents(records(spark, warehouse_dir), M, spec)


def samples_per_organ_per_study(spark, warehouse_dir):
    """Per study record, linked samples counted per organ, nested."""
    spec = DocumentSpec(root="study", aggregates=(
        SuccessorAggregate("sample", ("groupBy(organ)", "count(_id)"), "samples_per_organ"),))
    return documents.build_documents(records(spark, warehouse_dir), M, spec)


def patient_sexes_per_study(spark, warehouse_dir):
    """Per study record, the distinct sexes of its patients."""
    spec = DocumentSpec(root="study", aggregates=(
        SuccessorAggregate("patient", ("set(sex)",), "patient_sexes"),))
    return documents.build_documents(records(spark, warehouse_dir), M, spec)


PATIENT_DOCUMENT_SPEC = DocumentSpec(
    root="patient",
    properties=("age", "sex"),
    successor_properties=(SuccessorProperties("tissue", ("type",)),),
    aggregates=(
        SuccessorAggregate("sample", ("count(_id)",), "samples_total"),
        SuccessorAggregate("sample", ("groupBy(organ)", "count(_id)"), "samples_per_organ"),
        SuccessorAggregate("tissue", ("set(type)",), "tissue_types"),
    ),
)


def patient_documents(spark, warehouse_dir):
    """One document per patient: age, sex, tissues, sample count, samples per
    organ and tissue types."""
    return documents.build_documents(records(spark, warehouse_dir), M, PATIENT_DOCUMENT_SPEC)


def study_documents(spark, warehouse_dir):
    """The example study documents (see ``STUDY_DOCUMENT_SPEC``)."""
    return documents.build_documents(records(spark, warehouse_dir), M, STUDY_DOCUMENT_SPEC)


def study_subtree_sizes(spark, warehouse_dir):
    """Per study record, linked funds, patients, samples and tissues and the
    total fund amount. Each branch is reduced on its own, so funds never
    multiply patients."""
    r = records(spark, warehouse_dir)
    base = r.filter(col("_table") == "study").select(col("_id").alias("study__id"))
    facts = [
        rollup.count_fact(r, M, "study", "fund", "_id", "funds_total"),
        rollup.count_fact(r, M, "study", "patient", "_id", "patients_total"),
        rollup.count_fact(r, M, "study", "sample", "_id", "samples_total"),
        rollup.count_fact(r, M, "study", "tissue", "_id", "tissues_total"),
        rollup.sum_fact(r, M, "study", "fund", "amount", "fund_amount_total"),
    ]
    doc = base
    for f in facts:
        doc = doc.join(f, doc["study__id"] == f[rollup.KEY], "left").drop(rollup.KEY)
    zero = F.lit(0).cast(LongType())
    return doc.select("study__id",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("funds_total", "patients_total", "samples_total", "tissues_total")],
                      F.col("fund_amount_total").cast("double").alias("fund_amount_total"))


def study_search_facets(spark, warehouse_dir):
    """For every facet value a user can filter on, the number of studies
    matching it (own values or values of linked descendants)."""
    r = records(spark, warehouse_dir)
    studies = r.filter(col("_table") == "study")
    own = [studies.filter(col(f).isNotNull())
           .select(F.lit(f"study_{f}").alias("facet"), col(f).alias("value"),
                   col("_id").alias(rollup.KEY))
           for f in ("country", "type")]
    linked = []
    for succ, field in (("sample", "organ"), ("sample", "type"), ("tissue", "type"),
                        ("patient", "sex")):
        pairs = rollup.rollup_values(r, M, "study", succ, field, root_check="exists")
        linked.append(pairs.select(F.lit(f"{succ}_{field}").alias("facet"),
                                   col(field).alias("value"), rollup.KEY))
    allp = own[0]
    for p in own[1:] + linked:
        allp = allp.unionByName(p)
    return (allp.groupBy("facet", "value")
            .agg(F.countDistinct(rollup.KEY).alias("studies")))


def organ_type_matrix_per_study(spark, warehouse_dir):
    """Per study id, linked samples counted per (organ, type) combination."""
    r = records(spark, warehouse_dir)
    out = rollup.rollup_counts(r, M, "study", "sample", ("organ", "type"), None, "exists")
    return out.select(F.col(rollup.KEY).alias("study__id"), col("organ").alias("sample_organ"),
                      col("type").alias("sample_type"), F.col(rollup.COUNT).alias("samples"))


def study_sample_chunks(spark, warehouse_dir, chunk_size: int = 10_000,
                        index: str | None = None, out_dir: str | None = None, url: str | None = None):
    """Each study's sorted sample list cut into chunks of at most
    ``chunk_size``. With ``index`` the chunks are also bulk-loaded, one
    document per ``(study__id, chunk)`` with id ``<study__id>-<chunk>``."""
    r = records(spark, warehouse_dir)
    linked = rollup.rollup_counts(r, M, "study", "sample", ("_id", "organ", "type"), None,
                                  "exists")
    rows = expand_counts(linked.select(F.col(rollup.KEY).alias("study__id"), col("_id"),
                                       col("organ"), col("type"), rollup.COUNT), rollup.COUNT)
    out = chunks.chunk_sorted_lists(rows, "study__id", ["_id", "organ", "type"], chunk_size,
                                    "samples")
    if index is not None:
        out_dir = out_dir or new_run_dir(spark, "study_sample_chunks")
        keyed = out.select(F.concat_ws("-", "study__id", "chunk").alias("__doc"), "*")
        return index_load.index_rows(keyed, index, out_dir, doc_id="__doc", id_only=True, url=url)
    return out


def largest_studies(spark, warehouse_dir, k: int = 20):
    """The ``k`` studies with the most linked samples, ties by smaller id."""
    r = records(spark, warehouse_dir)
    ids = r.filter(col("_table") == "study").select(col("_id").alias(rollup.KEY)).distinct()
    samples = rollup.count_fact(r, M, "study", "sample", None, "samples")
    patients = rollup.count_fact(r, M, "study", "patient", None, "patients")
    zero = F.lit(0).cast(LongType())
    sized = (ids.join(samples, rollup.KEY, "left").join(patients, rollup.KEY, "left")
             .select(F.col(rollup.KEY).alias("study__id"),
                     F.coalesce("samples", zero).alias("samples"),
                     F.coalesce("patients", zero).alias("patients")))
    best = chunks.top_k(sized, k, [F.col("samples").desc(), F.col("study__id").asc()])
    return best.select("rank", "study__id", "samples", "patients")


def sample_documents(spark, warehouse_dir, index: str | None = None,
                     out_dir: str | None = None, url: str | None = None):
    """One document per sample and ancestor chain: its fields, its patient's
    and study's fields, and its tissues' types and count. With ``index`` the
    documents are bulk-loaded under the sample id and returned as sent."""
    r = records(spark, warehouse_dir)
    flat = hierarchy.flatten_leaves(r, M, "sample", {
        "sample": ("organ", "type"), "patient": ("age", "sex"), "study": ("country", "type")})
    tissues = (r.filter((col("_table") == "tissue") & col("_parent").isNotNull())
               .groupBy(col("_parent").alias("__sid"))
               .agg(F.sort_array(F.collect_set(col("type"))).alias("tissue_types"),
                    F.count(F.lit(1)).alias("tissues_total")))
    doc = flat.join(tissues, flat["sample__id"] == tissues["__sid"], "left").select(
        *[F.col(c) for c in flat.columns],
        F.coalesce("tissue_types", F.array().cast("array<string>")).alias("tissue_types"),
        F.coalesce("tissues_total", F.lit(0).cast(LongType())).alias("tissues_total"))
    if index is not None:
        out_dir = out_dir or new_run_dir(spark, "sample_documents")
        return index_load.index_rows(doc, index, out_dir, doc_id="sample__id", url=url)
    return doc


def patient_age_profile_per_study(spark, warehouse_dir):
    """Per distinct study id: patient count, known ages, min, max and mean age."""
    r = records(spark, warehouse_dir)
    ids = r.filter(col("_table") == "study").select(col("_id").alias("study__id")).distinct()
    ages = (r.filter((col("_table") == "patient") & col("_parent").isNotNull())
            .groupBy(col("_parent").alias("study__id"))
            .agg(F.count(F.lit(1)).alias("patients"), F.count(col("age")).alias("known_ages"),
                 F.min(col("age")).alias("min_age"), F.max(col("age")).alias("max_age"),
                 F.avg(col("age")).alias("mean_age")))
    zero = F.lit(0).cast(LongType())
    out = ids.join(ages, "study__id", "left")
    return out.select("study__id", F.coalesce("patients", zero).alias("patients"),
                      F.coalesce("known_ages", zero).alias("known_ages"),
                      "min_age", "max_age", "mean_age")


def approx_patients_per_organ(spark, warehouse_dir, lg_config_k: int = 14):
    """Per organ, exact sample count and a HyperLogLog estimate of distinct
    patients (mergeable sketches; relative standard error about
    1.04 / sqrt(2 ** lg_config_k))."""
    r = records(spark, warehouse_dir)
    s = r.filter((col("_table") == "sample") & col("organ").isNotNull())
    sketch = F.hll_sketch_agg(col("_parent"), lg_config_k)
    return (s.groupBy(col("organ").alias("organ"))
            .agg(F.count(F.lit(1)).alias("samples"), sketch.alias("__sk"))
            .select("organ", "samples",
                    F.hll_sketch_estimate("__sk").cast("double").alias("patients_estimate")))


def approx_age_quartiles_by_country(spark, warehouse_dir, accuracy: int = 10_000):
    """Per study country, approximate age quartiles over (patient, study)
    pairs. ``percentile_approx`` keeps a mergeable summary per group, so a
    large country is reduced map-side; its rank error is about 1 / accuracy."""
    r = records(spark, warehouse_dir)
    patients = (r.filter((col("_table") == "patient") & col("_parent").isNotNull())
                .select(col("_parent").alias("__sid"), col("age")))
    studies = r.filter(col("_table") == "study").select(col("_id").alias("__sid"),
                                                        col("country").alias("study_country"))
    pairs = patients.join(studies, "__sid", "inner")
    q = F.percentile_approx(col("age"), [0.25, 0.5, 0.75], accuracy)
    stats = pairs.groupBy("study_country").agg(F.count(col("age")).alias("n"), q.alias("q"))
    return stats.select("study_country", "n",
                        F.col("q")[0].cast(LongType()).alias("p25"),
                        F.col("q")[1].cast(LongType()).alias("p50"),
                        F.col("q")[2].cast(LongType()).alias("p75"))


# --- jobs that write -----------------------------------------------------------

def patient_slice_round_trip(spark, warehouse_dir, out_dir: str | None = None):
    """Write the patient slice as JSON Lines and read it back unchanged."""
    sliced = slice_patients(spark, warehouse_dir)
    out_dir = out_dir or new_run_dir(spark, "patients_json")
    json_lines.write_json_lines(sliced, out_dir)
    return json_lines.read_json_lines(spark, out_dir, sliced.schema)


def study_documents_json(spark, warehouse_dir, out_dir: str | None = None):
    """Run the example job description: build one document per study and
    write the documents as JSON Lines (null fields omitted, empty arrays
    kept); returns the documents read back."""
    out_dir = out_dir or new_run_dir(spark, "study_documents_json")
    return run_description(records(spark, warehouse_dir), EXAMPLE_DESCRIPTION, out_dir)


def _body(df: DataFrame, drop: tuple[str, ...] = ()) -> F.Column:
    return F.to_json(F.struct(*[col(c) for c in df.columns if c not in drop]))


def flat_sample_index(spark, warehouse_dir, index: str = "samples",
                      out_dir: str | None = None, url: str | None = None,
                    limits: BulkLimits = BulkLimits()):
    """Index one flat document per sample with its patient's and study's
    fields (no document id, as in the hand-written join job); returns the
    documents as the index received them."""
    flat = hierarchy.flatten_leaves(records(spark, warehouse_dir), M, "sample", {
        "sample": ("type", "organ"), "patient": ("age", "sex"), "study": ("country", "type")})
    out_dir = out_dir or new_run_dir(spark, "flat_sample_index")
    return index_load.index_rows(flat, index, out_dir, url=url, limits=limits)


def patients_per_study_age_index(spark, warehouse_dir, index: str = "patients_per_age",
                                 out_dir: str | None = None, url: str | None = None,
                    limits: BulkLimits = BulkLimits()):
    """Count patients per study and age and index the counts; returns the
    documents as the index received them."""
    counts = rollup.count_by_ancestor(records(spark, warehouse_dir), M, "study", "patient", "age",
                                      None, "patients_per_age")
    out_dir = out_dir or new_run_dir(spark, "patients_per_study_age_index")
    return index_load.index_rows(counts, index, out_dir, url=url, limits=limits)


def study_documents_index(spark, warehouse_dir, index: str = "studies",
                          out_dir: str | None = None, url: str | None = None,
                    limits: BulkLimits = BulkLimits()):
    """Index the example study documents under their study id (replace if
    present) and return what the index holds: ``doc_id, body``."""
    from arbor.sinks.staged import index_state, read_staged_requests

    doc = study_documents(spark, warehouse_dir)
    out_dir = out_dir or new_run_dir(spark, "study_documents_index")
    index_load.load_documents(
        doc.select(F.col("study__id").alias("doc_id"), _body(doc).alias("body")),
        index, out_dir, doc_id="doc_id", url=url, limits=limits)
    state = index_state(read_staged_requests(spark, out_dir))
    return state.select(F.col("doc_id").cast(LongType()).alias("doc_id"), "body")


def denormalized_type_tables(spark, warehouse_dir, out_dir: str | None = None):
    """Write every model type widened with its ancestors' columns, one
    Parquet table per type; returns ``type_name, rows`` per written table."""
    r = records(spark, warehouse_dir)
    out_dir = out_dir or new_run_dir(spark, "denormalized_type_tables")
    counts = []
    for t, df in hierarchy.denormalize_all(r, M).items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{t}")
        counts.append(spark.read.parquet(f"{out_dir}/{t}")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(t).alias("type_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Relational form of each model type: (table, foreign key column, fields).
EXPORT_TABLES = {
    "study": ("studies", None, ("country", "title", "type")),
    "fund": ("funds", "study_id", ("country", "amount")),
    "patient": ("patients", "study_id", ("age", "sex")),
    "sample": ("samples", "patient_id", ("organ", "type")),
    "tissue": ("tissues", "sample_id", ("type",)),
}


def export_type_tables(spark, warehouse_dir, out_dir: str | None = None):
    """Write the mixed table back in relational form, one table per type
    (exact repeats once), plus a report of ids with differing rows. Returns
    the written patients table."""
    r = records(spark, warehouse_dir)
    out_dir = out_dir or new_run_dir(spark, "export_type_tables")
    for t, (table, fk, fields) in EXPORT_TABLES.items():
        cols = [col("_id").alias("id")]
        if fk:
            cols.append(col("_parent").alias(fk))
        cols += [col(f) for f in fields]
        hierarchy.rows_of_type(r, M, t).select(*cols).distinct() \
            .write.mode("errorifexists").parquet(f"{out_dir}/{table}")
    conflicts = quality.conflicting_versions(r, M).filter(col("_table").isin(list(M.names)))
    conflicts.write.mode("errorifexists").parquet(f"{out_dir}/conflicting_ids")
    return spark.read.parquet(f"{out_dir}/patients")


# --- facets and document sizes -----------------------------------------------

def normalized_organ_facets(spark, warehouse_dir):
    """Studies per normalised organ facet value (NFKC, trimmed, collapsed
    white space, lower case), with the raw spellings that fold into it, so a
    facet filter on ``lung`` also finds ``Lung `` and ``ＬＵＮＧ``."""
    r = records(spark, warehouse_dir)
    pairs = rollup.rollup_values(r, M, "study", "sample", "organ", root_check="exists")
    spellings = pairs.select(col("organ")).distinct() \
        .withColumn("normal", normalize_facet_value(col("organ")))
    joined = pairs.join(spellings, "organ")
    return joined.groupBy("normal").agg(
        F.countDistinct(rollup.KEY).alias("studies"),
        F.sort_array(F.collect_set(col("organ"))).alias("variants"))


def study_document_sizes(spark, warehouse_dir, max_bytes: int = 4 * 1024 * 1024):
    """Per example study document: its compact JSON size in UTF-8 bytes, the
    number of nested sample entries, and whether its bulk entry fits the
    request byte limit on its own. Repeated sample entries are measured once."""
    doc = documents.build_documents(records(spark, warehouse_dir), M, STUDY_DOCUMENT_SPEC, counted_lists=True)
    zero, repeats = F.lit(0).cast(LongType()), lambda e: e[rollup.COUNT]
    entry_bytes = lambda e: F.octet_length(F.to_json(F.struct(e["type"].alias("type"), e["organ"].alias("organ")))) + 1  # and a comma
    entries = F.aggregate("sample", zero, lambda n, e: n + repeats(e))
    without = F.octet_length(F.to_json(F.struct(*[F.array().alias(c) if c == "sample" else col(c) for c in doc.columns])))
    size = without + F.greatest(F.aggregate("sample", zero, lambda n, e: n + entry_bytes(e) * repeats(e)) - 1, zero)
    entry = size + F.octet_length(action_line("studies", col("study__id"))) + F.lit(2)
    return doc.select("study__id", size.alias("document_bytes"),
                      entries.alias("sample_entries"),
                      (entry <= F.lit(max_bytes)).alias("fits_bulk_limit"))


def index_study_sample_chunks(spark, warehouse_dir):
    """Cut every study's sample list into chunks and index each chunk as
    its own document; returns the chunks as the index received them."""
    return study_sample_chunks(spark, warehouse_dir, index="study_sample_chunks")


def index_sample_documents(spark, warehouse_dir):
    """Build one document per sample and index it under the sample id;
    returns the documents as the index received them."""
    return sample_documents(spark, warehouse_dir, index="samples")
