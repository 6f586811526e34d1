"""Roll descendants up to their ancestors: counts, histograms, value sets, lists.

A descendant is linked to a root when an unbroken chain of parent records
joins them, and it counts once per distinct chain of intermediate records.
Rather than joining every descendant row up the chain (which sends all rows
of a hot parent to one task), each level is first reduced to one row per
``(parent id, group values)`` with a count, then joined to the next level's
``(id, parent id, multiplicity)`` table and reduced again. Every shuffle
therefore carries pre-aggregated rows, and map-side partial aggregation
absorbs hot keys. Only the final nesting of lists into one row per root is
inherently as large as the root's descendant list.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.model import Model, prefixed_name
from arbor.operators.hierarchy import col, rows_of_type

RootCheck = Literal["none", "exists", "multiply"]

KEY = "__root_id"
COUNT = "__n"


def _check_successor(model: Model, root: str, successor: str) -> tuple[str, ...]:
    if not model.is_descendant(successor, root):
        raise ValueError(f"{successor!r} is not a descendant of {root!r}")
    return model.path_to_ancestor(successor, root)


def _multiplicity(records: DataFrame, model: Model, type_name: str) -> DataFrame:
    """``(id, parent, m)``: how many records of a type share an id and parent."""
    ln = model.links
    return (
        rows_of_type(records, model, type_name)
        .groupBy(col(ln.id).alias("__id"), col(ln.parent).alias("__pid"))
        .agg(F.count(F.lit(1)).alias("__m"))
    )


def _root_ids(records: DataFrame, model: Model, root: str) -> DataFrame:
    ln = model.links
    return (
        rows_of_type(records, model, root)
        .groupBy(col(ln.id).alias(KEY))
        .agg(F.count(F.lit(1)).alias("__m"))
    )


def rollup_counts(records: DataFrame, model: Model, root: str, successor: str,
                  group_cols: Sequence[str] = (), counted: str | None = None,
                  root_check: RootCheck = "none", summed: str | None = None) -> DataFrame:
    """Per root id and group values, the number of linked successor records.

    Output columns ``__root_id``, the group columns (unprefixed successor
    fields) and ``__n``. ``counted`` counts only rows where that field is not
    null (``count(c)``); ``None`` counts rows. ``root_check`` decides what
    happens at the root: ``none`` keeps every id reached, ``exists`` keeps
    ids of existing root records (repeated root rows merge), ``multiply``
    counts one pair per root record. With ``summed`` the measure is the sum
    of that numeric field instead (null when no value is present).
    """
    path = _check_successor(model, root, successor)
    ln = model.links
    if summed:
        measure = F.sum(col(summed))
    else:
        measure = F.count(col(counted)) if counted else F.count(F.lit(1))
    cur = (
        rows_of_type(records, model, successor)
        .filter(col(ln.parent).isNotNull())
        .groupBy(col(ln.parent).alias(KEY), *[col(c) for c in group_cols])
        .agg(measure.alias(COUNT))
    )
    for t in path[:-1]:
        m = _multiplicity(records, model, t).filter(F.col("__pid").isNotNull())
        cur = (
            cur.join(m, cur[KEY] == m["__id"], "inner")
            .groupBy(F.col("__pid").alias(KEY), *[col(c) for c in group_cols])
            .agg(F.sum(F.col(COUNT) * F.col("__m")).alias(COUNT))
        )
    if root_check == "none":
        return cur
    roots = _root_ids(records, model, root)
    if root_check == "exists":
        return cur.join(roots.select(KEY), KEY, "left_semi")
    out = cur.join(roots, KEY, "inner")
    return out.select(KEY, *[col(c) for c in group_cols],
                      (F.col(COUNT) * F.col("__m")).alias(COUNT))


def rollup_values(records: DataFrame, model: Model, root: str, successor: str,
                  value: str, root_check: RootCheck = "none") -> DataFrame:
    """Distinct ``(__root_id, value)`` pairs of non-null successor values.

    Each level carries distinct pairs only, so duplicates never travel far.
    With ``root_check`` other than ``none`` only ids of existing root records
    are kept.
    """
    path = _check_successor(model, root, successor)
    ln = model.links
    cur = (
        rows_of_type(records, model, successor)
        .filter(col(ln.parent).isNotNull() & col(value).isNotNull())
        .select(col(ln.parent).alias(KEY), col(value))
        .distinct()
    )
    for t in path[:-1]:
        m = _multiplicity(records, model, t).filter(F.col("__pid").isNotNull())
        cur = (
            cur.join(m, cur[KEY] == m["__id"], "inner")
            .select(F.col("__pid").alias(KEY), col(value))
            .distinct()
        )
    if root_check != "none":
        cur = cur.join(_root_ids(records, model, root).select(KEY), KEY, "left_semi")
    return cur


def _sorted_list(entries: Column) -> Column:
    return F.sort_array(entries, asc=True)


def total(grouped: DataFrame, name: str, only: str | None = None) -> DataFrame:
    """``__root_id, name``: the sum of ``__n`` over a root's groups (only
    over groups whose boolean column ``only`` is true, when given)."""
    n = F.col(COUNT) if only is None else F.when(F.col(only), F.col(COUNT))
    return grouped.groupBy(KEY).agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name))


def nest_histogram(grouped: DataFrame, key: str, name: str, only: str | None = None) -> DataFrame:
    """``__root_id, name``: ``array<struct<key, count>>`` from counts grouped
    by (root, key, ...), sorted by key with nulls first; with ``only``, only
    rows whose boolean column ``only`` is true are counted.

    Shared inputs are not filtered before aggregating, so the same grouped
    result can feed several facts without being computed again.
    """
    n = F.col(COUNT) if only is None else F.when(F.col(only), F.col(COUNT))
    per_key = grouped.groupBy(KEY, col(key)).agg(F.sum(n).alias(COUNT)) \
        .filter(F.col(COUNT) > 0)
    return per_key.groupBy(KEY).agg(
        _sorted_list(F.collect_list(F.struct(col(key).alias(key),
                                             F.col(COUNT).alias("count")))).alias(name))


def nest_set(grouped: DataFrame, value: str, name: str) -> DataFrame:
    """``__root_id, name``: sorted distinct non-null values (``collect_list``
    skips nulls). The counts are read, so a grouped input shared with other
    facts keeps one plan and is computed once."""
    distinct = grouped.groupBy(KEY, col(value)).agg(F.sum(COUNT).alias(COUNT))
    present = F.when(F.col(COUNT) > 0, col(value))
    return distinct.groupBy(KEY).agg(_sorted_list(F.collect_list(present)).alias(name))


def nest_counted_list(grouped: DataFrame, names: Sequence[str], name: str) -> DataFrame:
    """``__root_id, name``: one ``struct(names..., __n)`` per distinct entry with
    the number of its repeats, sorted field by field with nulls first."""
    per_entry = grouped.groupBy(KEY, *[col(c) for c in names]).agg(F.sum(COUNT).alias(COUNT))
    packed = F.struct(*[col(c).alias(c) for c in names], F.col(COUNT).alias(COUNT))
    return per_entry.groupBy(KEY).agg(_sorted_list(F.collect_list(packed)).alias(name))


def repeat_entries(counted: Column, names: Sequence[str]) -> Column:
    """The full list, one ``struct(names...)`` per repeat, of a list from
    ``nest_counted_list``. Such a list can be long: expand it last."""
    return F.flatten(F.transform(
        counted, lambda e: F.array_repeat(F.struct(*[e[c].alias(c) for c in names]), e[COUNT].cast("int"))))


def count_fact(records: DataFrame, model: Model, root: str, successor: str,
               counted: str | None, name: str) -> DataFrame:
    """``__root_id, name``: linked successor count (``count(c)``)."""
    return rollup_counts(records, model, root, successor, (), counted).select(
        KEY, F.col(COUNT).alias(name))


def sum_fact(records: DataFrame, model: Model, root: str, successor: str,
             summed: str, name: str) -> DataFrame:
    """``__root_id, name``: sum of a successor field over linked records."""
    return rollup_counts(records, model, root, successor, (), None, summed=summed).select(
        KEY, F.col(COUNT).alias(name))


def histogram_fact(records: DataFrame, model: Model, root: str, successor: str,
                   key: str, counted: str | None, name: str) -> DataFrame:
    """``__root_id, name``: ``array<struct<key, count>>`` sorted by key, nulls first.

    A null key is a bucket of its own.
    """
    return nest_histogram(rollup_counts(records, model, root, successor, (key,), counted),
                          key, name)


def set_fact(records: DataFrame, model: Model, root: str, successor: str,
             value: str, name: str) -> DataFrame:
    """``__root_id, name``: sorted distinct non-null values of a successor field."""
    pairs = rollup_values(records, model, root, successor, value)
    return pairs.groupBy(KEY).agg(_sorted_list(F.collect_list(col(value))).alias(name))


def list_fact(records: DataFrame, model: Model, root: str, successor: str,
              names: Sequence[str], name: str) -> DataFrame:
    """``__root_id, name``: one ``struct(names...)`` per linked successor,
    duplicates kept, sorted ascending field by field with nulls first."""
    counted = nest_counted_list(rollup_counts(records, model, root, successor, tuple(names), None), names, name)
    return counted.select(KEY, repeat_entries(col(name), names).alias(name))


def count_by_ancestor(records: DataFrame, model: Model, ancestor: str, child: str,
                      attribute: str, counted: str | None = None,
                      name: str | None = None) -> DataFrame:
    """Flat rows ``<ancestor>__id, <child>_<attribute>, <name>``.

    Pairs each child record with every ancestor record it links to (inner;
    repeats on either side count each time) and counts the pairs per
    ancestor id and attribute value; a null value is its own group and an
    ancestor without linked children has no row.
    """
    ln = model.links
    name = name or f"{child}s_per_{attribute}"
    out = rollup_counts(records, model, ancestor, child, (attribute,), counted, "multiply")
    return out.select(
        F.col(KEY).alias(prefixed_name(ancestor, ln.id)),
        col(attribute).alias(prefixed_name(child, attribute)),
        F.col(COUNT).alias(name),
    )
