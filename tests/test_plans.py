"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from arbor.plans import orders, relational, study


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_study_documents_scan_only_what_they_need(spark, tables):
    plan = _plan(study.study_documents(spark, tables))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "EqualTo(_table," in line          # the type filter reaches the scan
        assert "title" not in line.split("ReadSchema:")[1]   # unused columns are pruned
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_type_filter_prunes_other_relational_tables(spark, tables):
    r = relational.relational_records(spark, tables)
    plan = _plan(r.filter(r["_table"] == "patient"))
    assert plan.count("FileScan parquet") == 1
    assert "patients.parquet" in plan


def test_order_roll_up_shuffles_pre_aggregated_rows(spark, tables):
    plan = _plan(orders.nation_documents(spark, tables))
    assert "partial_count" in plan or "partial_sum" in plan


def test_successor_lists_are_expanded_after_the_last_join(spark, tables):
    plan = study.study_documents(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "array_repeat" in plan and plan.rindex("array_repeat") < plan.index("Join")


def test_orphans_are_found_without_grouping(spark, tables):
    assert "Aggregate" not in _plan(study.orphan_records(spark, tables))
