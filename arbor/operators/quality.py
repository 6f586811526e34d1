"""Data-quality checks on entity records before they are joined or indexed.

They surface what inner joins silently drop (orphans, unreachable records),
what makes documents ambiguous (repeats, conflicting versions, unknown type
tags) and what splits facets (spelling variants of one value).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from arbor.functions.text import normalize_facet_value
from arbor.model import Model
from arbor.operators.hierarchy import col, rows_of_type


def orphan_records(records: DataFrame, model: Model) -> DataFrame:
    """Records of non-root model types whose parent link is null
    (``null_parent``) or names no record of the parent type
    (``missing_parent``). Columns ``_table, _id, _parent, reason``;
    repeated records repeat.

    Records go straight into the anti-join: nearly all differ, so counting them
    first would hold most of a type in memory.
    """
    ln = model.links
    parts = []
    for t in model.names:
        parent = model.parent_of(t)
        if parent is None:
            continue
        rows = rows_of_type(records, model, t).select(F.lit(t).alias("_table"), col(ln.id).alias("_id"), col(ln.parent).alias("_parent"))
        parent_ids = rows_of_type(records, model, parent).select(col(ln.id).alias("_parent"))
        nulls = rows.filter(F.col("_parent").isNull())
        missing = rows.filter(F.col("_parent").isNotNull()).join(parent_ids, "_parent", "left_anti")
        parts += [part.select("_table", "_id", "_parent", F.lit(reason).alias("reason"))
                  for part, reason in ((nulls, "null_parent"), (missing, "missing_parent"))]
    return reduce(DataFrame.unionByName, parts)


def reachability_by_type(records: DataFrame, model: Model) -> DataFrame:
    """Per model type: ``records``, ``reachable`` and ``unreachable`` counts.

    A record is reachable if it is a root record or some reachable record of
    its parent type has the id its parent link names. Each level works on
    ``(id, parent, rows)`` groups, so a parent with many children is one row.
    """
    ln = model.links
    out = []
    reach_ids: dict[str, DataFrame] = {}
    for t in _top_down(model):
        grouped = (rows_of_type(records, model, t)
                   .groupBy(col(ln.id).alias("id"), col(ln.parent).alias("pid"))
                   .agg(F.count(F.lit(1)).alias("n")))
        parent = model.parent_of(t)
        if parent is None:
            flagged = grouped.withColumn("ok", F.lit(True))
        else:
            ok = reach_ids[parent].select(F.col("id").alias("pid"), F.lit(True).alias("ok"))
            flagged = grouped.join(ok, "pid", "left")
        reach_ids[t] = flagged.filter(F.col("ok")).select("id").distinct()
        counts = flagged.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast(LongType()).alias("records"),
            F.coalesce(F.sum(F.when(F.col("ok"), F.col("n"))), F.lit(0)).cast(LongType())
            .alias("reachable"))
        out.append(counts.select(F.lit(t).alias("type_name"), "records", "reachable",
                                 (F.col("records") - F.col("reachable")).alias("unreachable")))
    return reduce(DataFrame.unionByName, out)


def _top_down(model: Model) -> list[str]:
    order, frontier = [], [model.root]
    while frontier:
        t = frontier.pop(0)
        order.append(t)
        frontier.extend(model.children_of(t))
    return order


def conflicting_versions(records: DataFrame, model: Model) -> DataFrame:
    """Entities ``(_table, _id)`` given by at least two distinct rows.

    Distinct rows are counted first with map-side partial aggregation, so
    even a row repeated millions of times reaches the per-entity step as a
    handful of pre-counted rows.
    """
    ln = model.links
    cols = [col(c) for c in records.columns]
    distinct_rows = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct_rows.groupBy(col(ln.tag).alias("_table"), col(ln.id).alias("_id"))
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") >= 2))


def repeated_record_counts(records: DataFrame, model: Model) -> DataFrame:
    """Per type tag as given: ``rows``, ``distinct_rows`` and ``repeats``."""
    ln = model.links
    cols = [col(c) for c in records.columns]
    distinct_rows = records.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct_rows.groupBy(col(ln.tag).alias("_table"))
            .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeats", F.col("rows") - F.col("distinct_rows")))


def unknown_type_tags(records: DataFrame, model: Model) -> DataFrame:
    """Tags that match no model type exactly, with row counts and the type
    they would match after trimming white space and lower-casing."""
    ln = model.links
    types = list(model.names)
    counts = (records.filter(~col(ln.tag).isin(types) | col(ln.tag).isNull())
              .groupBy(col(ln.tag).alias("_table")).agg(F.count(F.lit(1)).alias("rows")))
    folded = F.lower(F.regexp_replace(F.col("_table"), r"(?U)^\s+|\s+$", ""))
    suggested = F.when(folded.isin(types), folded).otherwise(F.lit(None).cast(StringType()))
    return counts.select("_table", "rows", suggested.alias("suggested"))


def value_variants(records: DataFrame, model: Model, type_name: str, field: str) -> DataFrame:
    """Raw values of one field, their normal facet form and how many raw
    values share it: ``<field>, normal, <plural>, variants``.

    Rows are counted per raw value first; normalisation then runs on the
    distinct values only.
    """
    counts = (rows_of_type(records, model, type_name).filter(col(field).isNotNull())
              .groupBy(col(field).alias(field)).agg(F.count(F.lit(1)).alias(f"{type_name}s")))
    normal = counts.withColumn("normal", normalize_facet_value(col(field)))
    w = Window.partitionBy("normal")
    return normal.select(field, "normal", f"{type_name}s",
                         F.count(F.lit(1)).over(w).alias("variants"))


def key_violations(child: DataFrame, parent: DataFrame, child_name: str, child_id: str,
                   foreign_key: str, parent_id: str) -> DataFrame:
    """Rows of a child table whose foreign key is null or matches no parent
    key: ``table_name, id, parent_id, reason``."""
    rows = child.select(F.col(child_id).cast(LongType()).alias("id"),
                        F.col(foreign_key).cast(LongType()).alias("parent_id"))
    keys = parent.select(F.col(parent_id).cast(LongType()).alias("parent_id")).distinct()
    nulls = rows.filter(F.col("parent_id").isNull()).withColumn("reason", F.lit("null_parent"))
    missing = (rows.filter(F.col("parent_id").isNotNull()).join(keys, "parent_id", "left_anti")
               .select("id", "parent_id", F.lit("missing_parent").alias("reason")))
    return nulls.unionByName(missing).select(F.lit(child_name).alias("table_name"), "id",
                                             "parent_id", "reason")


__all__ = [
    "conflicting_versions", "key_violations", "orphan_records", "reachability_by_type",
    "repeated_record_counts", "unknown_type_tags", "value_variants",
]
