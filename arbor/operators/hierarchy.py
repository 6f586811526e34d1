"""Type slices and ancestor joins over a mixed entity table.

Every function here but ``tag_root`` is a lazy DataFrame-to-DataFrame transform. Type tags are
matched exactly; joins are inner equi-joins on one key, so orphans, null
parent ids and everything below them drop out, and repeated parent records
multiply their children. Ancestor chains are joined top-down (root first, the
large leaf table last); a hot parent key is split at run time by adaptive
execution's skew-join handling rather than by hand.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.model import Model, prefixed_name
from arbor.workspace import written


def col(name: str) -> Column:
    """A column reference that tolerates dots and spaces in the name."""
    return F.col(f"`{name}`")


def rows_of_type(records: DataFrame, model: Model, type_name: str) -> DataFrame:
    """Records whose tag equals ``type_name`` exactly (case and spaces count).

    The type's own link columns, if the model names any, are presented under
    the model-wide names; a missing parent-id column reads as a typed null.
    """
    ln = model.links
    id_field, parent_field = model.link_fields(type_name)
    rows = records.filter(col(ln.tag) == F.lit(type_name))
    if id_field != ln.id:
        rows = rows.withColumn(ln.id, col(id_field))
    if parent_field not in records.columns:
        rows = rows.withColumn(ln.parent, F.lit(None).cast(LongType()))
    elif parent_field != ln.parent:
        rows = rows.withColumn(ln.parent, col(parent_field))
    return rows


def slice_type(records: DataFrame, type_name: str, columns: Sequence[str],
               tag: str = "_table") -> DataFrame:
    """Keep one type and the caller's columns, each prefixed ``<type>_``.

    A column that belongs to another type yields nulls; a column found in no
    record is an analysis error.
    """
    return records.filter(col(tag) == F.lit(type_name)).select(
        *[col(c).alias(prefixed_name(type_name, c)) for c in columns]
    )


def project_node(records: DataFrame, model: Model, type_name: str,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """Parent id, id and tag of one model type, then its fields, all prefixed.

    A table of root records may lack the parent-id column; it then reads as a
    typed null.
    """
    ln = model.links
    fields = model.fields_of(type_name) if fields is None else tuple(fields)
    cols = [
        col(ln.parent).alias(prefixed_name(type_name, ln.parent)),
        col(ln.id).alias(prefixed_name(type_name, ln.id)),
        col(ln.tag).alias(prefixed_name(type_name, ln.tag)),
    ] + [col(f).alias(prefixed_name(type_name, f)) for f in fields]
    return rows_of_type(records, model, type_name).select(*cols)


def join_parent(child: DataFrame, parent: DataFrame, child_type: str, parent_type: str,
                model: Model) -> DataFrame:
    """Attach the parent's prefixed columns to each child row (inner)."""
    ln = model.links
    ckey = prefixed_name(child_type, ln.parent)
    pkey = prefixed_name(parent_type, ln.id)
    return child.join(parent, child[f"`{ckey}`"] == parent[f"`{pkey}`"], "inner")


def denormalize_tree(records: DataFrame, model: Model, type_name: str,
                     fields: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Rows of ``type_name`` widened with every ancestor's prefixed columns.

    Columns: the node's, then each ancestor's, nearest first. Sibling
    branches never meet: only the node's own ancestor chain is joined.
    """
    fields = fields or {}
    node = project_node(records, model, type_name, fields.get(type_name))
    parent = model.parent_of(type_name)
    if parent is None:
        return node
    upper = denormalize_tree(records, model, parent, fields)
    return join_parent(node, upper, type_name, parent, model)


def denormalize_all(records: DataFrame, model: Model) -> dict[str, DataFrame]:
    """``denormalize_tree`` for every type of the model, as lazy DataFrames."""
    return {t: denormalize_tree(records, model, t) for t in model.names}


def flatten_leaves(records: DataFrame, model: Model, leaf: str,
                   fields: Mapping[str, Sequence[str]]) -> DataFrame:
    """One flat row per leaf record and ancestor chain.

    For the leaf and each ancestor, nearest first, the output has
    ``<type>__id`` and the chosen fields; parent-id and tag columns are
    dropped. Only the chosen columns are read from the input.
    """
    ln = model.links
    chain = (leaf,) + model.ancestors_of(leaf)
    wide = denormalize_tree(records, model, leaf, {t: tuple(fields.get(t, ())) for t in chain})
    keep = []
    for t in chain:
        keep.append(prefixed_name(t, ln.id))
        keep.extend(prefixed_name(t, f) for f in fields.get(t, ()))
    return wide.select(*[col(c) for c in keep])


def _links(records: DataFrame, model: Model, type_name: str) -> DataFrame:
    """``id`` and parent id (``above``) of every record of a type."""
    return rows_of_type(records, model, type_name).select(col(model.links.id).alias("id"), col(model.links.parent).alias("above"))


def _below(links: DataFrame, upper: DataFrame) -> DataFrame:
    """``(id, top)`` of records whose parents have theirs in ``upper``."""
    return links.join(upper.withColumnRenamed("id", "above"), "above").select("id", "top")


def resolve_ancestor(records: DataFrame, model: Model, descendant: str, ancestor: str) -> DataFrame:
    """Label each ``descendant`` record with the id of its ``ancestor``.

    Intermediate types are joined (inner, multiplicities kept); the ancestor
    id is read off the last parent link without looking the ancestor up, so
    a direct child needs no join. For equal types the label is the record's
    own id. Output: ``<descendant>__id, <ancestor>__id``.
    """
    model.path_to_ancestor(descendant, ancestor)
    if descendant == ancestor:
        found = _links(records, model, descendant).select("id", F.col("id").alias("top"))
    else:
        chain = (descendant, *model.ancestors_of(descendant))
        *lower, nearest = chain[:chain.index(ancestor)]
        found = _links(records, model, nearest).withColumnRenamed("above", "top")
        for name in reversed(lower):
            found = _below(_links(records, model, name), found)
    return found.select(F.col("id").alias(prefixed_name(descendant, model.links.id)),
                        F.col("top").alias(prefixed_name(ancestor, model.links.id)))


def tag_root(records: DataFrame, model: Model) -> DataFrame:
    """Tag every record of the model with the id of the root record at the top
    of its chain: ``_table, _id, <root>__id``.

    One row per record and unbroken chain of parent records up to a root
    record (the root's chain is itself); broken chains drop out and repeated
    records multiply. Each type's rows are written once, from the root down, and
    the types below are joined to them.
    """
    found: dict[str, DataFrame] = {}
    for name in sorted(model.names, key=lambda t: len(model.ancestors_of(t))):
        links = _links(records, model, name)
        tagged = links.select("id", F.col("id").alias("top")) if name == model.root else _below(links, found[model.parent_of(name)])
        found[name] = written(tagged, "root-tags")
    names = F.col("id").alias(model.links.id), F.col("top").alias(prefixed_name(model.root, model.links.id))
    return reduce(DataFrame.union, (rows.select(F.lit(name).alias(model.links.tag), *names) for name, rows in found.items()))


def ancestors_of_entities(records: DataFrame, model: Model, entities: DataFrame,
                          ancestor: str) -> DataFrame:
    """Ids of ``ancestor`` records above a set of ``(_table, _id)`` entities
    (an entity of the ancestor type counts as its own ancestor).

    The walk goes up one type at a time, joining only the entities found so
    far with that type's records, so its cost follows the size of the set.
    """
    ln = model.links
    found: dict[str, DataFrame] = {}
    order = sorted(model.names, key=lambda t: -len(model.ancestors_of(t)))
    for t in order:
        own = entities.filter(F.col(ln.tag) == F.lit(t)).select(F.col(ln.id).alias("id"))
        ids = own if t not in found else found[t].unionByName(own)
        if t == ancestor:
            return ids.distinct().select(F.col("id").alias(prefixed_name(ancestor, ln.id)))
        parent = model.parent_of(t)
        if parent is None:
            continue
        ups = (rows_of_type(records, model, t).select(col(ln.id).alias("id"),
                                                      col(ln.parent).alias("pid"))
               .join(ids.distinct(), "id", "left_semi").select(F.col("pid").alias("id"))
               .filter(F.col("id").isNotNull()))
        found[parent] = ups if parent not in found else found[parent].unionByName(ups)
    raise ValueError(f"{ancestor!r} is not in the model")


def subtree_records(records: DataFrame, model: Model, root_ids: DataFrame) -> DataFrame:
    """The records of the subtrees under the given root ids (column
    ``<root>__id``): root records with those ids, then, type by type, records
    whose parent id names a selected record of the parent type."""
    ln = model.links
    root = model.root
    chosen: dict[str, DataFrame] = {}
    ids = root_ids.select(F.col(prefixed_name(root, ln.id)).alias("__pid")).distinct()
    parts = []
    frontier = [(root, None)]
    while frontier:
        t, parent = frontier.pop(0)
        rows = rows_of_type(records, model, t)
        if parent is None:
            picked = rows.join(ids.withColumnRenamed("__pid", "__sel"),
                               col(ln.id) == F.col("__sel"), "left_semi")
        else:
            picked = rows.join(chosen[parent], col(ln.parent) == F.col("__sel"), "left_semi")
        chosen[t] = picked.select(col(ln.id).alias("__sel")).distinct()
        parts.append(picked)
        frontier.extend((c, t) for c in model.children_of(t))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
