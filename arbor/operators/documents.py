"""Declarative per-root documents.

A document spec names a root type and three kinds of facts:

* own properties of the root (``has_properties``),
* lists of chosen fields of all descendants of one type
  (``has_successors_with_properties``),
* aggregates over descendants of one type (``aggregates_successors``), whose
  ``funcs`` are an optional ``groupBy(field)`` followed by one ``count(field)``
  or ``set(field)``.

``build_documents`` returns one row per root record, childless ones included,
with missing counts as 0 and missing collections as ``[]``. Each fact is
reduced to one row per root id on its own before it meets the root table, so
two successor types never multiply each other.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.model import Model, prefixed_name
from arbor.operators.hierarchy import col, rows_of_type
from arbor.operators.rollup import (KEY, count_fact, histogram_fact, nest_counted_list, nest_histogram,
                                    nest_set, repeat_entries, rollup_counts, set_fact, total)


@dataclass(frozen=True)
class SuccessorProperties:
    successor: str
    names: tuple[str, ...]
    export_name: str | None = None

    @property
    def output(self) -> str:
        return self.export_name or self.successor


@dataclass(frozen=True)
class SuccessorAggregate:
    successor: str
    funcs: tuple[str, ...]
    export_name: str


@dataclass(frozen=True)
class DocumentSpec:
    root: str
    properties: tuple[str, ...] = ()
    successor_properties: tuple[SuccessorProperties, ...] = ()
    aggregates: tuple[SuccessorAggregate, ...] = ()
    name: str = "documents"
    output: str = "json"
    keep_parent: bool = True

    @staticmethod
    def from_dict(spec: Mapping) -> "DocumentSpec":
        """Read the JSON shape ``{name, output, root, root_facts: {...}}``."""
        facts = spec.get("root_facts", {})
        return DocumentSpec(
            root=spec["root"],
            properties=tuple(p["name"] for p in facts.get("has_properties", [])),
            successor_properties=tuple(
                SuccessorProperties(p["successor_type"], tuple(p["names"]), p.get("export_name"))
                for p in facts.get("has_successors_with_properties", [])
            ),
            aggregates=tuple(
                SuccessorAggregate(a["successor_type"], tuple(a["funcs"]), a["export_name"])
                for a in facts.get("aggregates_successors", [])
            ),
            name=spec.get("name", "documents"),
            output=spec.get("output", "json"),
        )


_FUNC = re.compile(r"^\s*(groupBy|count|set)\(\s*([^()]+?)\s*\)\s*$")


def parse_funcs(funcs: Sequence[str]) -> tuple[str | None, str, str]:
    """``(group_field or None, 'count'|'set', field)`` from an aggregate's funcs."""
    parsed = []
    for f in funcs:
        m = _FUNC.match(f)
        if not m:
            raise ValueError(f"unknown aggregate function {f!r}")
        parsed.append((m.group(1), m.group(2)))
    if len(parsed) == 1 and parsed[0][0] in ("count", "set"):
        return None, parsed[0][0], parsed[0][1]
    if len(parsed) == 2 and parsed[0][0] == "groupBy" and parsed[1][0] in ("count", "set"):
        if parsed[1][0] == "set":
            raise ValueError("set(...) after groupBy(...) is not supported")
        return parsed[0][1], parsed[1][0], parsed[1][1]
    raise ValueError(f"unsupported aggregate {list(funcs)!r}")


def root_properties(records: DataFrame, model: Model, root: str,
                    properties: Sequence[str]) -> DataFrame:
    """Root records narrowed to ``<root>__id, <root>__parent`` and the
    requested properties, each prefixed with the root's name."""
    ln = model.links
    return rows_of_type(records, model, root).select(
        col(ln.id).alias(prefixed_name(root, ln.id)),
        col(ln.parent).alias(prefixed_name(root, ln.parent)),
        *[col(p).alias(prefixed_name(root, p)) for p in properties],
    )


def _facts_by_successor(spec: DocumentSpec) -> dict[str, list[tuple]]:
    """Facts grouped by successor type, in spec order within each group:
    ``(position, kind, output name, details...)``."""
    grouped: dict[str, list[tuple]] = {}
    pos = 0
    for sp in spec.successor_properties:
        grouped.setdefault(sp.successor, []).append((pos, "list", sp.output, tuple(sp.names)))
        pos += 1
    for agg in spec.aggregates:
        group, fn, field = parse_funcs(agg.funcs)
        counted = None if field == "*" else field
        if group is not None:
            fact = (pos, "histogram", agg.export_name, group, counted)
        elif fn == "count":
            fact = (pos, "count", agg.export_name, counted)
        else:
            fact = (pos, "set", agg.export_name, field)
        grouped.setdefault(agg.successor, []).append(fact)
        pos += 1
    return grouped


def _single_fact(records: DataFrame, model: Model, root: str, successor: str, fact: tuple):
    kind, name = fact[1], fact[2]
    if kind == "list":
        return nest_counted_list(rollup_counts(records, model, root, successor, fact[3]), fact[3], name)
    if kind == "histogram":
        return histogram_fact(records, model, root, successor, fact[3], fact[4], name)
    if kind == "count":
        return count_fact(records, model, root, successor, fact[3], name)
    return set_fact(records, model, root, successor, fact[3], name)


def _shared_facts(records: DataFrame, model: Model, root: str, successor: str,
                  facts: list[tuple]) -> list[DataFrame]:
    """Facts of one successor type derived from a single roll-up.

    The successor's records are grouped once by every column any of its
    facts needs (plus a not-null flag per counted column), carried up the
    tree once, and each fact is then cut from that shared result.
    """
    flags: dict[str, str] = {}
    cols: list[str] = []

    def need(c: str) -> None:
        if c not in cols:
            cols.append(c)

    for fact in facts:
        kind = fact[1]
        if kind == "list":
            for c in fact[3]:
                need(c)
        elif kind == "histogram":
            need(fact[3])
        elif kind == "set":
            need(fact[3])
        counted = fact[4] if kind == "histogram" else fact[3] if kind == "count" else None
        if counted is not None:
            flags.setdefault(counted, f"__has_{len(flags)}")
            need(flags[counted])
    flagged = records
    own_links = dict(zip((model.links.id, model.links.parent), model.link_fields(successor)))
    for c, flag in flags.items():
        flagged = flagged.withColumn(flag, col(own_links.get(c, c)).isNotNull())
    base = rollup_counts(flagged, model, root, successor, tuple(cols))
    out = []
    for fact in facts:
        kind, name = fact[1], fact[2]
        if kind == "list":
            out.append(nest_counted_list(base, fact[3], name))
        elif kind == "histogram":
            only = flags[fact[4]] if fact[4] is not None else None
            out.append(nest_histogram(base, fact[3], name, only))
        elif kind == "count":
            only = flags[fact[3]] if fact[3] is not None else None
            out.append(total(base, name, only))
        else:
            out.append(nest_set(base, fact[3], name))
    return out


def _fact_frames(records: DataFrame, model: Model, spec: DocumentSpec):
    """(output name, per-root DataFrame, kind, fields of a list) in spec order."""
    ordered = []
    for successor, facts in _facts_by_successor(spec).items():
        if not model.is_descendant(successor, spec.root):
            raise ValueError(f"{successor!r} is not a descendant of {spec.root!r}")
        if len(facts) == 1:
            frames = [_single_fact(records, model, spec.root, successor, facts[0])]
        else:
            frames = _shared_facts(records, model, spec.root, successor, facts)
        for fact, df in zip(facts, frames):
            ordered.append((fact[0], fact[2], df, fact[1], fact[3]))
    ordered.sort(key=lambda x: x[0])
    return [entry[1:] for entry in ordered]


def build_documents(records: DataFrame, model: Model, spec: DocumentSpec, counted_lists: bool = False) -> DataFrame:
    """One document row per root record, following ``spec``.

    Columns: ``<root>__id``, ``<root>__parent`` (unless ``keep_parent`` is
    false), the prefixed properties, then one column per successor list and
    per aggregate, in spec order. A successor that is not a strict
    descendant, an unknown function or clashing output names are errors.

    Successor lists are joined with repeated entries counted and get their full
    length in the last step; with ``counted_lists`` they stay as they are (see
    ``rollup.nest_counted_list``).
    """
    ln = model.links
    for sp in spec.successor_properties:
        if not model.is_descendant(sp.successor, spec.root):
            raise ValueError(f"{sp.successor!r} is not a descendant of {spec.root!r}")
    base = root_properties(records, model, spec.root, spec.properties)
    facts = _fact_frames(records, model, spec)
    names = list(base.columns) + [fact[0] for fact in facts]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"output names clash: {names}")
    id_col = prefixed_name(spec.root, ln.id)
    doc = base
    for name, df, *_ in facts:
        doc = doc.join(df, doc[f"`{id_col}`"] == df[KEY], "left").drop(KEY)
    selected = []
    for c in base.columns:
        if c == prefixed_name(spec.root, ln.parent) and not spec.keep_parent:
            continue
        selected.append(col(c))
    for name, df, kind, fields in facts:
        if kind == "count":
            selected.append(F.coalesce(col(name), F.lit(0).cast(LongType())).alias(name))
        else:
            empty = F.array().cast(df.schema[name].dataType)
            value = F.coalesce(col(name), empty)
            selected.append((repeat_entries(value, fields) if kind == "list" and not counted_lists else value).alias(name))
    return doc.select(*selected)
