"""Synthetic study → patient → sample hierarchies, generated on the executors.

Ids are dense from 0 within each type. With a fixed fan-out a child's parent id
is its id divided by the fan-out, so the hierarchy needs no join to build; with
a given number of children for each parent, ids follow from running totals.
Every attribute is picked from its value list by a hash of (seed, type, field,
id), so a rerun or a different partitioning gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from arbor.workspace import written

#: The values that each attribute is drawn from, by type and field.
VALUES = {
    "study": {"country": ("UK", "US", "Germany", "Japan", "Russia"), "type": ("clinical", "other")},
    "patient": {"age": range(80), "sex": ("male", "female")},
    "sample": {"type": ("Type_1", "Type_2", "Type_3"), "organ": ("Liver", "Lung", "Heart", "Brain")},
}
FANOUT = 100
DEFAULT_SEED = 1

ATTRIBUTES = {"country": "string", "type": "string", "age": "bigint", "sex": "string", "organ": "string"}
COLUMNS = ("_table", "_id", "_parent", *ATTRIBUTES)

_ROWS_PER_PARTITION = 2_000_000
_CHILDREN_PER_ROW = 100_000

Values = Mapping[str, Mapping[str, Sequence]]


def hash_pick(seed: int, type_name: str, field: str, ident: Column, n: int) -> Column:
    """An integer in [0, n) fixed by (seed, type, field, id): the first 32
    bits of the MD5 of ``seed:type:field:id``, modulo n."""
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(type_name), F.lit(field),
                      ident.cast(StringType()))
    return F.pmod(F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast(LongType()), F.lit(n))


def _choice(seed: int, type_name: str, field: str, ident: Column, values: Sequence) -> Column:
    """One of ``values``, or null when there are none."""
    if not len(values):
        return F.lit(None)
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (hash_pick(seed, type_name, field, ident, len(values)) + 1).cast("int"))


def entity_values(type_name: str, ident: Column, seed: int, fanout: int, values: Values) -> dict[str, Column]:
    """The generated values of one record of ``type_name`` with id ``ident``."""
    parent = F.lit(None) if type_name == "study" else F.floor(ident / fanout)
    lists = values[type_name]
    return {"_table": F.lit(type_name), "_id": ident.cast(LongType()), "_parent": parent.cast(LongType())} | {
        field: _choice(seed, type_name, field, ident, lists.get(field, ())).cast(kind) for field, kind in ATTRIBUTES.items()}


def _range(spark: SparkSession, n: int):
    parts = max(spark.sparkContext.defaultParallelism, n // _ROWS_PER_PARTITION, 1)
    return spark.range(0, n, 1, parts)


def generate_by_level(spark: SparkSession, studies: int, seed: int = DEFAULT_SEED,
                      fanout: int = FANOUT, values: Values = VALUES) -> DataFrame:
    """All studies, then all patients, then all samples (breadth-first)."""
    levels = [("study", studies), ("patient", studies * fanout),
              ("sample", studies * fanout * fanout)]
    out = None
    for type_name, n in levels:
        record = entity_values(type_name, F.col("id"), seed, fanout, values)
        part = _range(spark, n).select(*[record[c].alias(c) for c in COLUMNS])
        out = part if out is None else out.unionByName(part)
    return out


def generate_by_subtree(spark: SparkSession, studies: int, seed: int = DEFAULT_SEED,
                        fanout: int = FANOUT, values: Values = VALUES) -> DataFrame:
    """The same rows in pre-order (a study, then each patient followed by its
    samples), each tagged with its study id in ``_partition``.

    Position ``p`` decodes to its record arithmetically: a study's subtree
    spans ``1 + fanout + fanout**2`` positions, a patient's ``1 + fanout``.
    """
    per_study = 1 + fanout + fanout * fanout
    per_patient = 1 + fanout
    p = F.col("id")
    root = F.floor(p / per_study)
    r = p - root * per_study
    j = F.floor((r - 1) / per_patient)
    k = (r - 1) - j * per_patient
    patient_id = root * fanout + j
    sample_id = patient_id * fanout + (k - 1)
    kind = F.when(r == 0, F.lit("study")).when(k == 0, F.lit("patient")).otherwise(F.lit("sample"))
    ident = F.when(r == 0, root).when(k == 0, patient_id).otherwise(sample_id).cast(LongType())
    staged = _range(spark, studies * per_study).select(
        kind.alias("__kind"), ident.alias("__id"), root.cast(LongType()).alias("_partition"))
    per_type = {t: entity_values(t, F.col("__id"), seed, fanout, values)
                for t in ("study", "patient", "sample")}
    picked = []
    for name in COLUMNS:
        expr = F.when(F.col("__kind") == "study", per_type["study"][name]) \
            .when(F.col("__kind") == "patient", per_type["patient"][name]) \
            .otherwise(per_type["sample"][name])
        picked.append(expr.alias(name))
    return staged.select(*picked, "_partition")


def running_total(rows: DataFrame, order: Sequence[str], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows before each one in the order of
    the columns ``order``, which together are unique.

    The rows are sorted over many tasks. Only one total for each of these parts
    passes through a single task.
    """
    sorted_rows = rows.withColumn("__amount", amount).repartitionByRange(*order).withColumn("__part", F.spark_partition_id())
    parts = written(sorted_rows, "running-total")
    totals = parts.groupBy("__part").agg(F.sum("__amount").alias("__total"))
    before = totals.select("__part", (F.sum("__total").over(Window.orderBy("__part")) - F.col("__total")).alias("__before"))
    within = F.sum("__amount").over(Window.partitionBy("__part").orderBy(*order)) - F.col("__amount")
    return parts.join(F.broadcast(before), "__part").withColumn(name, F.col("__before") + within).drop("__amount", "__part", "__before")


def _children(parents: DataFrame) -> DataFrame:
    """``_id`` and ``_parent`` of the children of ``parents`` (``_id`` and their
    number, ``children``), numbered in the order of their parents.

    Parents with many children are first cut into pieces, which are then spread.
    """
    first = running_total(parents.where("children > 0"), ["_id"], F.col("children"), "first")
    last = F.col("first") + F.col("children") - 1
    pieces = first.select(F.col("_id").alias("_parent"), last.alias("last"),
                          F.explode(F.sequence("first", last, F.lit(_CHILDREN_PER_ROW).cast("bigint"))).alias("start"))
    stop = F.least(F.col("start") + _CHILDREN_PER_ROW - 1, F.col("last"))
    return pieces.repartition("start").select(F.explode(F.sequence("start", stop)).alias("_id"), "_parent")


def children_in_tables(studies: DataFrame, patients: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The shape of real tables, for ``generate_by_children``: studies numbered by
    ``id`` and patients by (their study's number, ``id``), with the number of
    children of each. Patients without a study and samples without such a
    patient are left out."""
    def counted(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
        counts = children.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("children"))
        return parents.join(counts, "id", "left").fillna(0, ["children"])

    numbered = written(running_total(counted(studies.select("id"), patients, "study_id"), ["id"], F.lit(1), "_id"), "numbered-studies")
    placed = patients.select("id", "study_id").join(numbered.select(F.col("id").alias("study_id"), F.col("_id").alias("study")), "study_id")
    ordered = running_total(counted(placed, samples, "patient_id"), ["study", "id"], F.lit(1), "_id")
    return numbered.select("_id", "children"), ordered.select("_id", "children")


def values_in_tables(studies: DataFrame, patients: DataFrame, samples: DataFrame) -> DataFrame:
    """The distinct values of every attribute in real tables: ``_table``, ``field`` and ``value`` (as text)."""
    tables = {"study": studies, "patient": patients, "sample": samples}
    lists = [table.select(F.lit(name).alias("_table"), F.explode(F.create_map(
        *[part for field in VALUES[name] for part in (F.lit(field), F.col(field).cast("string"))])).alias("field", "value"))
        for name, table in tables.items()]
    return lists[0].union(lists[1]).union(lists[2]).where("value is not null").distinct()


def value_table(spark: SparkSession, values: Values = VALUES) -> DataFrame:
    """Value lists of the caller in the form of ``values_in_tables``."""
    rows = [(name, field, str(v)) for name, fields in values.items() for field, items in fields.items() for v in items]
    return spark.createDataFrame(rows, "_table string, field string, value string").distinct()


def generate_by_children(studies: DataFrame, patients: DataFrame, values: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A hierarchy in which every parent has a number of children of its own.

    ``studies`` and ``patients`` hold the ids ``_id`` from 0 without gaps and the
    number of ``children`` of each; ``patients`` must have as many rows as
    ``studies`` have children. ``values`` lists the values of each attribute
    (``_table``, ``field``, ``value``); one without values is null. Lists are
    joined, so they may be long. The columns are those of ``generate_by_level``.
    """
    lists = written(running_total(values, ["_table", "field", "value"], F.lit(1), "place"), "value-lists")
    spans = {(r._table, r.field): r for r in lists.groupBy("_table", "field").agg(F.min("place").alias("first"), F.count("*").alias("size")).collect()}
    levels = {"study": studies.select("_id", F.lit(None).cast(LongType()).alias("_parent")),
              "patient": _children(studies), "sample": _children(patients)}
    out = None
    for name, rows in levels.items():
        for field, kind in ATTRIBUTES.items():
            span = spans.get((name, field))
            if span is None:
                rows = rows.withColumn(field, F.lit(None).cast(kind))
                continue
            options = lists.where((F.col("_table") == name) & (F.col("field") == field)).select("place", F.col("value").cast(kind).alias(field))
            rows = rows.withColumn("place", hash_pick(seed, name, field, F.col("_id"), span["size"]) + span["first"]).join(options, "place").drop("place")
        part = rows.select(F.lit(name).alias("_table"), *COLUMNS[1:])
        out = part if out is None else out.unionByName(part)
    return out


def write_generated(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write generated rows in their order (``json`` or ``parquet``); an
    existing folder is an error."""
    df.write.mode("errorifexists").format(fmt).save(folder)
