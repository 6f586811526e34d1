"""Jobs over the relational form of the study model: tables ``studies``,
``patients`` and ``samples`` linked by ``study_id`` and ``patient_id``."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.model import Model
from arbor.operators import documents, hierarchy, quality
from arbor.plans.study import STUDY_DOCUMENT_SPEC
from arbor.sinks import index_load
from arbor.sinks.bulk import BulkLimits
from arbor.sources.relational import TypeTable, ingest_tables
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir

# study → patient → sample, as the relational tables hold it.
RELATIONAL_MODEL = Model.tree(
    {"study": None, "patient": "study", "sample": "patient"},
    {"study": ("country", "type"), "patient": ("age", "sex"), "sample": ("organ", "type")},
)


def relational_records(spark: SparkSession, warehouse_dir: str | None = None,
                       tables: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The three tables as one mixed entity table. ``tables`` may supply
    them directly (for example from ``read_jdbc_table``); otherwise they are
    read from the warehouse folder."""
    tables = dict(tables or {})
    for name in ("studies", "patients", "samples"):
        if name not in tables:
            tables[name] = read_table(spark, warehouse_dir, name)
    return ingest_tables([
        TypeTable("study", tables["studies"], "id", None, {"country": "country", "type": "type"}),
        TypeTable("patient", tables["patients"], "id", "study_id", {"age": "age", "sex": "sex"},
                  {"age": LongType()}),
        TypeTable("sample", tables["samples"], "id", "patient_id",
                  {"organ": "organ", "type": "type"}),
    ])


def ingest_relational_tables(spark, warehouse_dir):
    """Merge studies, patients and samples into one entity table."""
    return relational_records(spark, warehouse_dir)


def relational_key_violations(spark, warehouse_dir):
    """Patients and samples whose foreign key is null or matches no parent."""
    t = partial(read_table, spark, warehouse_dir)
    return quality.key_violations(t("patients"), t("studies"), "patients", "id", "study_id", "id") \
        .unionByName(quality.key_violations(t("samples"), t("patients"), "samples", "id",
                                            "patient_id", "id"))


def relational_organ_facets_by_country(spark, warehouse_dir):
    """Samples, distinct patients and distinct studies per study country and
    organ. Samples are first counted per (patient, organ), so a patient with
    very many samples travels as one row per organ."""
    t = partial(read_table, spark, warehouse_dir)
    per_patient = (t("samples").filter(F.col("patient_id").isNotNull())
                   .groupBy("patient_id", F.col("organ").alias("sample_organ"))
                   .agg(F.count(F.lit(1)).alias("n")))
    patients = t("patients").select(F.col("id").alias("patient_id"), "study_id")
    studies = t("studies").select(F.col("id").alias("study_id"),
                                  F.col("country").alias("study_country"))
    linked = per_patient.join(patients, "patient_id").join(studies, "study_id")
    return (linked.groupBy("study_country", "sample_organ")
            .agg(F.sum("n").alias("samples"), F.countDistinct("patient_id").alias("patients"),
                 F.countDistinct("study_id").alias("studies")))


def relational_flat_samples(spark, warehouse_dir, index: str | None = None,
                            out_dir: str | None = None, url: str | None = None,
                    limits: BulkLimits = BulkLimits()):
    """One flat document per sample with its patient's and study's fields;
    with ``index`` they are bulk-loaded under the sample id and returned as
    the index received them."""
    r = relational_records(spark, warehouse_dir)
    flat = hierarchy.flatten_leaves(r, RELATIONAL_MODEL, "sample", {
        "sample": ("type", "organ"), "patient": ("age", "sex"), "study": ("country", "type")})
    if index is not None:
        out_dir = out_dir or new_run_dir(spark, "relational_flat_samples")
        return index_load.index_rows(flat, index, out_dir, doc_id="sample__id", url=url, limits=limits)
    return flat


def relational_study_documents(spark, warehouse_dir, index: str | None = None,
                               out_dir: str | None = None, url: str | None = None,
                    limits: BulkLimits = BulkLimits()):
    """The example study documents built from the relational tables; with
    ``index`` they are bulk-loaded under the study id and returned as the
    index received them."""
    doc = documents.build_documents(relational_records(spark, warehouse_dir), RELATIONAL_MODEL,
                                    STUDY_DOCUMENT_SPEC)
    if index is not None:
        out_dir = out_dir or new_run_dir(spark, "relational_study_documents")
        return index_load.index_rows(doc, index, out_dir, doc_id="study__id", url=url, limits=limits)
    return doc


def index_relational_study_documents(spark, warehouse_dir):
    """Build and bulk-load the relational study documents; returns them."""
    return relational_study_documents(spark, warehouse_dir, index="studies")


def index_relational_flat_samples(spark, warehouse_dir):
    """Build and bulk-load the flat relational sample documents; returns them."""
    return relational_flat_samples(spark, warehouse_dir, index="samples")

