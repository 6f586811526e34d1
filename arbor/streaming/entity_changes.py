"""Structured Streaming over a log of entity change messages.

A message carries ``kafka_partition``, ``msg_offset``, ``event_time``, a
``key`` (``<type>:<id>``) and ``value``, the entity as a JSON object, or null
when the entity was deleted. A message is identified by (partition, offset);
redelivered copies are dropped by streaming de-duplication, whose state
holds one entry per message id (use the RocksDB state store provider for
large logs).

Every job runs as a streaming query with a checkpoint, so a stopped job
resumes from its saved progress. Appends go to file sinks (exactly-once by
their metadata log); ``foreachBatch`` outputs are committed per batch
attempt (``CommittedOutput``), and keyed results keep only the rows each
batch changed, resolved to the latest row per key on reading, with
periodic compaction (``KeyedTable``). A replayed batch publishes a new
attempt instead of overwriting, and each batch costs what it changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType, StructField,
                               StructType)

from arbor.sinks.committed import CommittedOutput
from arbor.sources.landing import is_object, parsed

ENTITY_VALUE_SCHEMA = StructType([
    StructField("_id", LongType()), StructField("_parent", LongType()),
    StructField("_table", StringType()), StructField("age", LongType()),
    StructField("amount", DoubleType()), StructField("country", StringType()),
    StructField("organ", StringType()), StructField("sex", StringType()),
    StructField("title", StringType()), StructField("type", StringType()),
])
ENTITY_FIELDS = [f.name for f in ENTITY_VALUE_SCHEMA.fields]
MESSAGE_ID = ["kafka_partition", "msg_offset"]


# --- sources ---------------------------------------------------------------------

def read_message_log(spark: SparkSession, path: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a message log stored as Parquet (a file or a folder of files).

    The path is given to the file source as a glob, which matches a single
    file as well as a folder that new files are added to.
    """
    schema = spark.read.parquet(path).schema
    glob = path.rstrip("/")
    glob = glob[:-1] + f"[{glob[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(glob)


def from_kafka(kafka: DataFrame) -> DataFrame:
    """Map a Kafka source's columns onto the message columns."""
    return kafka.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"), F.col("timestamp").alias("event_time"),
        F.col("key").cast(StringType()).alias("key"),
        F.col("value").cast(StringType()).alias("value"))


# --- parsing ---------------------------------------------------------------------

def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id (a redelivered copy counts once)."""
    return messages.dropDuplicates(MESSAGE_ID)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed rows: message columns, ``deleted``, ``malformed`` and the
    entity fields (null on deletions; unknown keys dropped)."""
    value = F.col("value")
    fields = F.from_json(value, ENTITY_VALUE_SCHEMA)
    malformed = value.isNotNull() & ~is_object(parsed(value))
    return messages.select(
        "kafka_partition", "msg_offset", "event_time", "key", "value",
        value.isNull().alias("deleted"), malformed.alias("malformed"),
        *[F.when(~malformed, fields[f]).alias(f) for f in ENTITY_FIELDS])


PARSED_COLUMNS = ["kafka_partition", "msg_offset", "event_time", "key", "deleted"] + ENTITY_FIELDS


# --- running ---------------------------------------------------------------------

def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``on_batch``, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


class KeyedTable:
    """A keyed table kept current by micro-batches without rewriting it.

    Each batch commits the full current rows of the keys it changed as a
    new attempt under ``<root>/changes`` (see ``CommittedOutput``). Reading
    resolves every key to its row from the latest batch. Every
    ``compact_every`` batches the resolved table is committed as a base
    under ``<root>/base``, so reads only combine the latest base with the
    batches after it. Nothing is overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str],
                 compact_every: int = 20):
        self.spark, self.root, self.schema = spark, root, schema
        self.keys, self.compact_every = list(keys), compact_every
        self.changes = CommittedOutput(spark, f"{root}/changes")
        self.base = CommittedOutput(spark, f"{root}/base")

    def base_version(self, until: int | None = None) -> int | None:
        versions = [b for b, _ in self.base.committed() if until is None or b <= until]
        return versions[-1] if versions else None

    def read(self, until: int | None = None) -> DataFrame:
        """The table as of the latest batch, or as of batch ``until``."""
        fields = self.schema.fieldNames()
        base_v = self.base_version(until)
        rows = self.changes.read(self.schema, after=base_v, with_batch=True)
        if until is not None:
            rows = rows.filter(F.col("batch") <= until)
        if base_v is not None:
            base = self.base.read(self.schema, after=base_v - 1, with_batch=True) \
                .filter(F.col("batch") == base_v)
            rows = base.unionByName(rows)
        others = [f for f in fields if f not in self.keys]
        latest = F.max_by(F.struct(*[F.col(f) for f in others]), F.col("batch"))
        return rows.groupBy(*self.keys).agg(latest.alias("__r")) \
            .select(*self.keys, *[F.col(f"__r.{f}").alias(f) for f in others]) \
            .select(*fields)

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Record the current rows of the keys changed by batch ``batch_id``."""
        self.changes.write(changed.select(*self.schema.fieldNames()), batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.base.write(self.read(), batch_id)


# --- jobs ------------------------------------------------------------------------

def parse_job(messages: DataFrame, out_dir: str) -> None:
    """Append parsed, de-duplicated messages to the Parquet table
    ``out_dir/entities`` and values that are not JSON objects to
    ``out_dir/quarantine``.

    Each output is a file sink with its own checkpoint: its metadata log
    makes the appends exactly-once across restarts, and readers of the
    folder see committed files only.
    """
    parsed = parse_messages(distinct_messages(messages))
    sinks = [
        (parsed.filter(~F.col("malformed")).select(*PARSED_COLUMNS), "entities"),
        (parsed.filter(F.col("malformed")).select(*MESSAGE_ID, "event_time", "key", "value"),
         "quarantine"),
    ]
    for df, name in sinks:
        query = (df.writeStream.format("parquet").outputMode("append")
                 .option("checkpointLocation", f"{out_dir}/_checkpoint_{name}")
                 .trigger(availableNow=True).start(f"{out_dir}/{name}"))
        query.awaitTermination()


def _state_schema(parsed: DataFrame) -> StructType:
    ts = parsed.schema["event_time"].dataType
    return StructType(
        [StructField("key", StringType()), StructField("deleted", BooleanType())]
        + list(ENTITY_VALUE_SCHEMA.fields)
        + [StructField("last_offset", LongType()), StructField("last_event_time", ts),
           StructField("versions", LongType()), StructField("live_versions", LongType())])


def entity_state_job(messages: DataFrame, out_dir: str,
                     after_batch: Callable[[KeyedTable, DataFrame, int], None] | None = None
                     ) -> KeyedTable:
    """Keep the latest message of every key (highest offset; event time does
    not decide) with its version counts, in the keyed table ``out_dir/state``.

    The streaming aggregation keeps per-key state; each batch emits only the
    keys it changed, and only those rows are written. ``after_batch`` is
    called with the table, the recorded rows of the batch (read back, so the
    micro-batch is not computed twice) and the batch id, for example to
    refresh documents that depend on them.
    """
    parsed = parse_messages(distinct_messages(messages)).filter(~F.col("malformed"))
    latest = F.max_by(F.struct("deleted", *ENTITY_FIELDS, "msg_offset", "event_time"),
                      F.col("msg_offset"))
    agg = parsed.groupBy("key").agg(
        latest.alias("m"), F.count(F.lit(1)).alias("versions"),
        F.count_if(~F.col("deleted")).alias("live_versions"))
    state_rows = agg.select(
        "key", F.col("m.deleted").alias("deleted"), *[F.col(f"m.{f}").alias(f) for f in ENTITY_FIELDS],
        F.col("m.msg_offset").alias("last_offset"), F.col("m.event_time").alias("last_event_time"),
        "versions", "live_versions")
    spark = messages.sparkSession
    snapshot = KeyedTable(spark, f"{out_dir}/state", _state_schema(parsed), ["key"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot.apply(batch, batch_id)
        if after_batch is not None:
            recorded = snapshot.changes.read(snapshot.schema, after=batch_id - 1)
            after_batch(snapshot, recorded, batch_id)

    run_available(state_rows, on_batch, f"{out_dir}/_checkpoint", "update")
    return snapshot


def live_entities(state: DataFrame) -> DataFrame:
    """Keys whose latest message is not a deletion."""
    return state.filter(~F.col("deleted"))


def latest_entities(state: DataFrame) -> DataFrame:
    return live_entities(state).select(
        "key", *ENTITY_FIELDS, "last_offset", "last_event_time", "versions")


def deleted_entities(state: DataFrame) -> DataFrame:
    """Keys whose latest message is a deletion, with the number of non-null
    versions before it."""
    return state.filter(F.col("deleted")).select(
        "key", F.col("last_offset").alias("deleted_offset"),
        F.col("last_event_time").alias("deleted_at"),
        F.col("live_versions").alias("had_versions"))


def pending_children(state: DataFrame, parent_types: dict[str, str]) -> DataFrame:
    """Live entities of a child type whose parent is null or is not a live
    entity of the parent type."""
    live = live_entities(state)
    mapping = F.create_map(*[F.lit(x) for kv in parent_types.items() for x in kv])
    children = live.filter(F.col("_table").isin(list(parent_types))) \
        .select("key", "_table", "_id", "_parent", mapping[F.col("_table")].alias("__ptype"))
    parents = live.select(F.col("_table").alias("__ptype"), F.col("_id").alias("_parent")) \
        .distinct()
    missing = children.filter(F.col("_parent").isNotNull()) \
        .join(parents, ["__ptype", "_parent"], "left_anti")
    nulls = children.filter(F.col("_parent").isNull())
    return nulls.unionByName(missing).select("key", "_table", "_id", "_parent")


def arrivals_job(messages: DataFrame, out_dir: str) -> KeyedTable:
    """Messages and deletions per event-time hour (UTC) and entity type.

    No watermark is set, so a message is counted however late it arrives;
    the state is one row per (hour, type).
    """
    msgs = distinct_messages(messages)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("event_time")) / 3600) * 3600)
    counts = msgs.groupBy(hour.alias("hour"),
                          F.substring_index(F.col("key"), ":", 1).alias("entity_type")) \
        .agg(F.count(F.lit(1)).alias("messages"),
             F.count_if(F.col("value").isNull()).alias("deletions"))
    spark = messages.sparkSession
    schema = StructType([StructField("hour", messages.schema["event_time"].dataType),
                         StructField("entity_type", StringType()),
                         StructField("messages", LongType()), StructField("deletions", LongType())])
    snapshot = KeyedTable(spark, f"{out_dir}/hours", schema, ["hour", "entity_type"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot.apply(batch, batch_id)

    run_available(counts, on_batch, f"{out_dir}/_checkpoint", "update")
    return snapshot


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def late_messages_job(messages: DataFrame, out_dir: str, lag_seconds: int = 3600,
                      block: int = 100_000) -> None:
    """Flag messages whose event time is more than ``lag_seconds`` before the
    largest event time of earlier offsets in the same partition.

    The largest event time seen so far per partition is carried between
    batches in a small keyed table. Within a batch, offsets are cut into
    blocks of ``block``: a running maximum inside each block, the maximum of
    all earlier blocks (a window over one row per block) and the carried
    value together give the prior maximum, so no partition's batch is
    handled by a single task. Offsets of a partition are assumed to arrive
    in order across batches, as a log delivers them.
    """
    msgs = distinct_messages(messages).select("kafka_partition", "msg_offset", "key", "event_time")
    spark = messages.sparkSession
    late_out = CommittedOutput(spark, f"{out_dir}/late")
    carried = KeyedTable(spark, f"{out_dir}/partitions", StructType([
        StructField("kafka_partition", messages.schema["kafka_partition"].dataType),
        StructField("max_event_time", messages.schema["event_time"].dataType)]),
        ["kafka_partition"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        prev = carried.read(until=batch_id - 1)  # a replayed batch must not see its own result
        b = batch.withColumn("__blk", F.floor(F.col("msg_offset") / block))
        earlier_blocks = Window.partitionBy("kafka_partition").orderBy("__blk") \
            .rowsBetween(Window.unboundedPreceding, -1)
        blocks = b.groupBy("kafka_partition", "__blk").agg(F.max("event_time").alias("__bm")) \
            .withColumn("__before", F.max("__bm").over(earlier_blocks)).drop("__bm")
        within = Window.partitionBy("kafka_partition", "__blk").orderBy("msg_offset") \
            .rowsBetween(Window.unboundedPreceding, -1)
        b = b.withColumn("__in_block", F.max("event_time").over(within)) \
            .join(blocks, ["kafka_partition", "__blk"]).join(prev, "kafka_partition", "left")
        prior = F.greatest(F.col("__in_block"), F.col("__before"), F.col("max_event_time"))
        lag = (_micros(prior) - _micros(F.col("event_time")))
        flagged = b.filter(lag > F.lit(lag_seconds * 1_000_000)).select(
            "kafka_partition", "msg_offset", "key", "event_time",
            F.floor(lag / 1_000_000).cast(LongType()).alias("lag_seconds"))
        late_out.write(flagged, batch_id)
        upd = batch.groupBy("kafka_partition").agg(F.max("event_time").alias("__m"))
        merged = upd.join(prev, "kafka_partition", "left").select(
            "kafka_partition", F.greatest("max_event_time", "__m").alias("max_event_time"))
        carried.apply(merged, batch_id)

    run_available(msgs, on_batch, f"{out_dir}/_checkpoint")
