"""Roll-ups against a brute-force reading of the chain rules on random trees."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arbor.model import STUDY_MODEL
from arbor.operators.documents import (DocumentSpec, SuccessorAggregate, SuccessorProperties,
                                       build_documents)
from tests.fixtures import records

IDS = st.integers(min_value=0, max_value=4)
PARENTS = st.one_of(st.none(), IDS)
ORGANS = st.sampled_from(["Lung", "Heart", None])


def _row(table):
    return st.fixed_dictionaries({"_table": st.just(table), "_id": IDS, "_parent": PARENTS,
                                  "organ": ORGANS, "type": st.sampled_from(["a", "b", None])})


TREES = st.tuples(
    st.lists(st.fixed_dictionaries({"_table": st.just("study"), "_id": IDS}), max_size=4),
    st.lists(_row("patient"), max_size=6),
    st.lists(_row("sample"), max_size=10),
    st.lists(_row("tissue"), max_size=10),
)

SPEC = DocumentSpec(
    root="study",
    successor_properties=(SuccessorProperties("tissue", ("type",)),),
    aggregates=(
        SuccessorAggregate("sample", ("count(_id)",), "samples_total"),
        SuccessorAggregate("sample", ("groupBy(organ)", "count(_id)"), "per_organ"),
        SuccessorAggregate("sample", ("set(type)",), "sample_types"),
        SuccessorAggregate("tissue", ("count(_id)",), "tissues_total"),
    ))


def _chains(rows_by_type, study_id):
    """Linked samples and tissues of a study id, one entry per chain."""
    patients = [p for p in rows_by_type["patient"] if p["_parent"] == study_id]
    samples = [s for p in patients for s in rows_by_type["sample"]
               if s["_parent"] is not None and s["_parent"] == p["_id"]]
    tissues = [t for s in samples for t in rows_by_type["tissue"]
               if t["_parent"] is not None and t["_parent"] == s["_id"]]
    return samples, tissues


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(TREES)
def test_documents_match_brute_force(spark, tree):
    studies, patients, samples, tissues = tree
    rows_by_type = {"study": studies, "patient": patients, "sample": samples, "tissue": tissues}
    df = records(spark, [r for part in tree for r in part])
    got = sorted((r.study__id, [e.type for e in r.tissue], r.samples_total,
                  [(e.organ, e["count"]) for e in r.per_organ], r.sample_types, r.tissues_total)
                 for r in build_documents(df, STUDY_MODEL, SPEC).collect())
    expected = []
    for study in studies:
        linked_samples, linked_tissues = _chains(rows_by_type, study["_id"])
        organs = Counter(s["organ"] for s in linked_samples)
        expected.append((
            study["_id"],
            sorted((t["type"] for t in linked_tissues), key=lambda v: (v is not None, v or "")),
            len(linked_samples),
            sorted(organs.items(), key=lambda kv: (kv[0] is not None, kv[0] or "")),
            sorted({s["type"] for s in linked_samples if s["type"] is not None}),
            len(linked_tissues),
        ))
    assert got == sorted(expected)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(TREES)
def test_root_tags_and_reachability_match_brute_force(spark, tree):
    from arbor.operators import hierarchy, quality

    studies, patients, samples, tissues = tree
    df = records(spark, [r for part in tree for r in part])
    parent_type = {"patient": "study", "sample": "patient", "tissue": "sample"}
    rows_by_type = {"study": studies, "patient": patients, "sample": samples, "tissue": tissues}

    def roots(t, row):
        if t == "study":
            return [row["_id"]]
        if row["_parent"] is None:
            return []
        ups = [p for p in rows_by_type[parent_type[t]] if p["_id"] == row["_parent"]]
        return [r for p in ups for r in roots(parent_type[t], p)]

    expected = sorted((t, row["_id"], r) for t, rows in rows_by_type.items()
                      for row in rows for r in roots(t, row))
    got = sorted(tuple(r) for r in hierarchy.tag_root(df, STUDY_MODEL).collect())
    assert got == expected

    reach = {r.type_name: (r.records, r.reachable)
             for r in quality.reachability_by_type(df, STUDY_MODEL).collect()}
    for t, rows in rows_by_type.items():
        assert reach[t] == (len(rows), sum(1 for row in rows if roots(t, row)))
