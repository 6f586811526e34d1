"""Landed JSON Lines: audit, profile and parse raw lines into typed entities.

A landed table holds ``file``, ``line_no`` and the line's text ``value``. Lines
are parsed on the executors with Spark's JSON and VARIANT expressions:
``try_parse_json`` decides whether a line is one JSON object and gives each
value's kind, while a ``map<string,string>`` reading keeps the literal text
of numbers, so ``1.0`` is a float even though its value is whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from arbor.sinks.committed import CommittedOutput
from arbor.workspace import new_run_dir

# Entity fields carried by a landed line, with their output types.
ENTITY_FIELDS = (
    ("age", "bigint"), ("amount", "double"), ("country", "string"), ("organ", "string"),
    ("sex", "string"), ("title", "string"), ("type", "string"),
)

_INTEGER_TEXT = r"^-?[0-9]+$"


def parsed(value: Column) -> Column:
    """The line as a VARIANT, or null when it is not one complete JSON value.

    The parser stops after the first value, so text after it shows only when
    the line must fit both into an array and into an object.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), value, F.lit("}")))
    return F.when(in_array.isNotNull(), F.variant_get(in_object, "$.v", "variant"))


def is_object(variant: Column) -> Column:
    """True when the parsed line is a JSON object."""
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def is_blank(value: Column) -> Column:
    """Empty or only white space."""
    return value.isNull() | value.rlike(r"(?U)^\s*$")


def raw_texts(value: Column) -> Column:
    """Top-level values as their JSON text (strings unquoted)."""
    return F.from_json(value, "map<string,string>")


def value_kind(variant_value: Column, text: Column) -> Column:
    """JSON kind of one value: string, integer, float, boolean, null, object or array."""
    schema = F.schema_of_variant(variant_value)
    return (F.when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(text.rlike(_INTEGER_TEXT), F.lit("integer"))
            .otherwise(F.lit("float")))


def key_kinds(lines: DataFrame) -> DataFrame:
    """For every top-level key of object lines and each JSON kind it takes,
    the number of lines: ``key_name, kind, lines``."""
    objs = (lines.select(parsed(F.col("value")).alias("v"), raw_texts(F.col("value")).alias("raw"))
            .filter(is_object(F.col("v"))))
    pairs = objs.select(F.explode(F.col("v").cast("map<string,variant>")).alias("key_name", "val"),
                        "raw")
    kinds = pairs.select("key_name", value_kind(F.col("val"), F.col("raw")[F.col("key_name")])
                         .alias("kind"))
    return kinds.groupBy("key_name", "kind").agg(F.count(F.lit(1)).alias("lines"))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: total, empty, bad and good lines and the line range."""
    blank = is_blank(F.col("value"))
    good = ~blank & is_object(parsed(F.col("value")))
    flags = lines.select("file", "line_no", blank.alias("blank"), good.alias("good"))
    return flags.groupBy("file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("blank")).alias("empty_lines"),
        F.count_if(~F.col("blank") & ~F.col("good")).alias("bad_lines"),
        F.count_if(F.col("good")).alias("good_lines"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Line texts occurring at least twice: copies, distinct files and the
    first occurrence by (file, line_no). Empty values are ignored."""
    first = F.min(F.struct("file", "line_no"))
    return (lines.filter(F.col("value") != "")
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("file").alias("files"),
                 first.alias("first"))
            .filter(F.col("copies") >= 2)
            .select("value", "copies", "files", F.col("first.file").alias("first_file"),
                    F.col("first.line_no").alias("first_line_no")))


def _whole_number(variant_value: Column) -> Column:
    """BIGINT when the value is a number or numeric string with a whole value."""
    d = F.try_variant_get(variant_value, "$", "decimal(38,18)")
    return F.when((d == F.floor(d)) & (F.schema_of_variant(variant_value) != "BOOLEAN"), d.cast(LongType()))


def split_entity_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)``: typed entity rows and quarantined lines.

    A line is good when it is one JSON object whose ``_id`` is an integer and
    whose ``_table`` is a string. ``_parent`` falls back to ``_parentId``
    when the ``_parent`` key is absent; ``age`` converts numbers and numeric
    strings with a whole value; unknown keys are dropped.
    """
    v = parsed(F.col("value"))
    staged = lines.select("file", "line_no", "value", v.alias("v"),
                          raw_texts(F.col("value")).alias("raw"))
    vid = F.variant_get(F.col("v"), "$._id", "variant")
    vtab = F.variant_get(F.col("v"), "$._table", "variant")
    good_flag = (is_object(F.col("v"))
                 & (F.schema_of_variant(vid) != "STRING")
                 & F.coalesce(F.col("raw")["_id"].rlike(_INTEGER_TEXT), F.lit(False))
                 & F.coalesce(F.schema_of_variant(vtab) == "STRING", F.lit(False)))
    flagged = staged.withColumn("good", F.coalesce(good_flag, F.lit(False)))
    parent_var = F.variant_get(F.col("v"), "$._parent", "variant")
    parent = F.when(parent_var.isNotNull(), F.try_variant_get(F.col("v"), "$._parent", "bigint")) \
        .otherwise(F.try_variant_get(F.col("v"), "$._parentId", "bigint"))
    cols = [
        "file", "line_no",
        F.try_variant_get(F.col("v"), "$._id", "bigint").alias("_id"),
        parent.alias("_parent"),
        F.variant_get(F.col("v"), "$._table", "string").alias("_table"),
        F.try_variant_get(F.col("v"), "$._partition", "bigint").alias("_partition"),
        _whole_number(F.variant_get(F.col("v"), "$.age", "variant")).alias("age"),
        F.try_variant_get(F.col("v"), "$.amount", "double").alias("amount"),
    ] + [F.try_variant_get(F.col("v"), f"$.{name}", "string").alias(name)
         for name, kind in ENTITY_FIELDS if kind == "string"]
    good = flagged.filter("good").select(*cols)
    bad = flagged.filter(~F.col("good")).select("file", "line_no", "value")
    return good, bad


def ingest_entity_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write good lines as typed rows partitioned by ``_table`` under
    ``out_dir/entities`` and bad lines under ``out_dir/quarantine``.

    Each run writes a new attempt of both outputs and commits it after
    Spark's commit protocol has published the files (``CommittedOutput``);
    readers see the latest committed run only, so a rerun after a stop
    leaves every line exactly once and nothing is overwritten. Returns the
    committed entity rows.
    """
    good, bad = split_entity_lines(lines)
    spark: SparkSession = lines.sparkSession
    entities = CommittedOutput(spark, f"{out_dir}/entities")
    quarantine = CommittedOutput(spark, f"{out_dir}/quarantine")
    run = (entities.latest_batch() or 0) + 1
    quarantine.write(bad, run)
    entities.write(good, run, partition_by=["_table"])
    _, path = entities.committed()[-1]
    return spark.read.schema(good.schema).option("basePath", path).parquet(path) \
        .select(*good.columns)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Read mixed-type entity lines (column ``value``) into one table.

    Its columns are the union of all keys, with types inferred from the
    complete objects; a key holding both numbers and strings becomes a string.
    Lines that are not one JSON object keep their text in
    ``_corrupt_record`` and have nothing else; the name is reserved, so a key
    of that name in an object is left out. Blank lines are left out.
    """
    spark: SparkSession = lines.sparkSession
    flagged = lines.where(~is_blank(F.col("value"))).select("value", is_object(parsed(F.col("value"))).alias("good"))
    folder = new_run_dir(spark, "complete-lines")
    # Line breaks in a complete object are white space between its tokens.
    flagged.where("good").select(F.translate("value", "\r\n", "  ")).write.text(folder)
    found = spark.read.json(folder).schema
    entity = F.from_json("value", found)
    return flagged.select(F.when(~F.col("good"), F.col("value")).alias("_corrupt_record"),
                          *[F.when(F.col("good"), entity[key]).alias(key) for key in found.fieldNames() if key != "_corrupt_record"])


def scan_entities(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON Lines files of mixed-type entities (see ``scan_lines``)."""
    return scan_lines(spark.read.text(paths))
