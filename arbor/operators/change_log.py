"""Merging a log of entity changes into a table of records.

A message names an entity by its key ``<type>:<id>``. Its value is the entity as
one JSON object, which replaces all its records, or null, which removes them.
The message with the highest offset decides, since a key always goes to the same
partition; redelivered copies therefore need no separate step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbor.model import Model, prefixed_name
from arbor.operators import hierarchy
from arbor.sources.landing import is_object, parsed
from arbor.workspace import written

_KEY = r"(?s)^(.*):(-?[0-9]+)$"


def is_readable(value: Column) -> Column:
    """Null, or exactly one complete JSON object."""
    return value.isNull() | is_object(parsed(value))


def unreadable_messages(messages: DataFrame) -> DataFrame:
    """Messages that change nothing, redelivered ones once."""
    return messages.where(~is_readable(F.col("value"))).dropDuplicates(["kafka_partition", "msg_offset"])


def latest_changes(messages: DataFrame) -> DataFrame:
    """The deciding message of every entity that has a readable one:
    ``_table``, ``_id``, ``msg_offset``, ``event_time`` and ``value``."""
    last = F.max_by(F.struct("msg_offset", "event_time", "value"), "msg_offset").alias("last")
    return (messages.where(is_readable(F.col("value")))
            .groupBy(F.regexp_extract("key", _KEY, 1).alias("_table"), F.regexp_extract("key", _KEY, 2).cast("bigint").alias("_id"))
            .agg(last).select("_table", "_id", "last.*"))


def new_records(changes: DataFrame, like: DataFrame) -> DataFrame:
    """The records that ``changes`` (as from ``latest_changes``) bring, with the
    columns of ``like``: absent keys are null, unknown ones are dropped."""
    entity = F.from_json("value", like.schema).alias("entity")
    return changes.where("value is not null").select(entity).select("entity.*")


def apply_changes(records: DataFrame, changes: DataFrame) -> DataFrame:
    """``records`` after ``changes`` (as from ``latest_changes``).

    A changed entity loses all its records and gets one with the fields of its
    object. Other records stay as they are, repeats included. Applying the same
    changes again alters nothing.
    """
    return records.join(changes.select("_table", "_id"), ["_table", "_id"], "left_anti").select(records.columns).unionByName(new_records(changes, records))


def _members(records: DataFrame, model: Model, roots: DataFrame) -> DataFrame:
    """Every entity below ``roots`` with its root: the type's tag, the id, the
    root's id, and whether it belonged there before (``was``) and does after (``now``).

    A chain of records held before if all its records did, and likewise after.
    Each type's members are written before the next type below is joined to
    them, which keeps the plans small and runs every join once.
    """
    ln, root = model.links, roots.columns[0]
    found: dict[str, DataFrame] = {}
    for name in sorted(model.names, key=lambda t: len(model.ancestors_of(t))):
        rows = hierarchy.rows_of_type(records, model, name).select(ln.id, F.col(ln.parent).alias("above"), "was", "now")
        if name == model.root:
            placed = rows.withColumn(root, F.col(ln.id)).join(roots, root, "left_semi")
        else:
            above = found[model.parent_of(name)].select(F.col(ln.id).alias("above"), root, F.col("was").alias("above_was"), F.col("now").alias("above_now"))
            placed = rows.join(above, "above").select(ln.id, root, F.expr("was and above_was").alias("was"), F.expr("now and above_now").alias("now"))
        each = placed.where("was or now").groupBy(ln.id, root).agg(F.bool_or("was").alias("was"), F.bool_or("now").alias("now"))
        found[name] = written(each.select(F.lit(name).alias(ln.tag), ln.id, root, "was", "now"), "members")
    return reduce(DataFrame.union, found.values())


def membership_changes(before: DataFrame, after: DataFrame, changes: DataFrame, model: Model) -> DataFrame:
    """Per root entity, how many entities ``changes`` made it gain or lose, and
    how many it kept whose records differ: ``<root>__id``, ``gained``, ``lost``,
    ``changed``. Roots without any are left out.

    Of ``after`` only the records of changed entities are used; it may be just
    those (see ``new_records``). All others are the same before and after and are
    kept once. Only the subtrees of roots that stand above a changed entity,
    before or after, are looked at; all others have the same members as before.
    """
    root = prefixed_name(model.root, model.links.id)
    entity = [model.links.tag, model.links.id]
    ids = changes.select(*entity)
    marked = before.join(ids.withColumn("is_changed", F.lit(True)), entity, "left") \
        .select(*before.columns, F.lit(True).alias("was"), F.col("is_changed").isNull().alias("now"))
    changed = after.join(ids, entity, "left_semi").select(*before.columns, F.lit(False).alias("was"), F.lit(True).alias("now"))
    records = written(marked.unionByName(changed), "marked-records")
    touched = written(hierarchy.ancestors_of_entities(records, model, ids, model.root), "touched-roots")
    members = _members(records, model, touched)

    row = F.to_json(F.struct(*before.columns))
    old, new = (F.array_sort(F.collect_set(F.when(F.col(side), row))) for side in ("was", "now"))
    differing = (records.where("not (was and now)").groupBy(*entity).agg(old.alias("old"), new.alias("new"))
                 .where("old <> new").select(*entity, F.lit(True).alias("differs")))
    counts = members.join(differing, entity, "left").groupBy(root).agg(
        F.count_if(~F.col("was")).alias("gained"), F.count_if(~F.col("now")).alias("lost"),
        F.count_if(F.expr("was and now and differs")).alias("changed"))
    return counts.where("gained + lost + changed > 0")
