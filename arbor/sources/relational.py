"""Relational input: one table per entity type, linked by foreign keys.

``ingest_tables`` recasts such tables as one mixed entity table: each
table's primary key becomes the id, its foreign key the parent id and the
type name a literal tag. Because the tag is a literal, a later filter on one
type lets Spark drop every other table's branch from the plan, so operators
written for the mixed table read only the tables they need.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType

from arbor.model import Links


@dataclass(frozen=True)
class TypeTable:
    """One input table: its type name, key columns and the fields to carry.

    ``fields`` maps output field names to source column names (or column
    expressions); ``casts`` fixes the output type of chosen fields so that a
    field shared by several tables has one type.
    """

    type_name: str
    table: DataFrame
    id: str | F.Column
    parent: str | F.Column | None = None
    fields: Mapping[str, str | F.Column] = field(default_factory=dict)
    casts: Mapping[str, DataType] = field(default_factory=dict)


def _expr(c: str | F.Column) -> F.Column:
    return F.col(f"`{c}`") if isinstance(c, str) else c


def ingest_tables(tables: Sequence[TypeTable], links: Links = Links()) -> DataFrame:
    """Union per-type tables into one entity table.

    Columns: tag, id, parent id (all ids as BIGINT), then every field of any
    table in name order; fields a type lacks are null.
    """
    all_fields = sorted({f for t in tables for f in t.fields})
    parts = []
    for t in tables:
        parent = (_expr(t.parent).cast(LongType()) if t.parent is not None
                  else F.lit(None).cast(LongType()))
        cols = [F.lit(t.type_name).alias(links.tag), _expr(t.id).cast(LongType()).alias(links.id),
                parent.alias(links.parent)]
        for name, src in t.fields.items():
            c = _expr(src)
            if name in t.casts:
                c = c.cast(t.casts[name])
            cols.append(c.alias(name))
        parts.append(t.table.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(links.tag, links.id, links.parent, *[F.col(f"`{f}`") for f in all_fields])


def read_jdbc_table(spark, url: str, table: str, *, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    partitions: int | None = None, properties: Mapping[str, str] | None = None,
                    fetch_size: int = 10_000) -> DataFrame:
    """Read one table over JDBC.

    With ``partition_column`` and bounds the read is split into
    ``partitions`` range queries that run in parallel on the executors;
    without them a single task reads the whole table.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(partitions or 1)))
    return reader.load()
