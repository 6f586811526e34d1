"""Reading staged bulk requests back into Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows are pieces of requests: the request's load, task and number there, the
#: number of the piece's first entry in the request, and the piece's entries. A
#: long entry is cut into several rows, which ``piece`` numbers; else it is null.
REQUESTS = "load string, part bigint, request bigint, first bigint, index_name string, op string, entries array<string>, piece int"
#: Parquet keeps whole row groups in memory, and texts of documents shrink a lot
#: when they are compressed.
STAGING_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}

#: One row per item of each attempt to send a request. The name keeps the folder
#: out of reads of the requests beside it.
ITEMS = "load_id string, request_id string, action string, attempt int, entry string, status int, error string, failed boolean"
ITEM_LOG = "_items"


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of the requests staged in ``folder`` and the folders below it."""
    return spark.read.schema(REQUESTS).option("recursiveFileLookup", "true").parquet(folder)


def read_staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of all requests staged in ``folder`` (see ``request_entries``)."""
    return request_entries(read_requests(spark, folder))


def entry_texts(requests: DataFrame) -> DataFrame:
    """One row per staged entry: ``load, part, request, index_name, op``, its
    number in the request (``entry``) and its whole ``text``."""
    keys = ["load", "part", "request", "index_name", "op"]
    whole = requests.where(F.col("piece").isNull()).select(*keys, "first", F.posexplode("entries").alias("position", "text"))
    pieces = F.sort_array(F.collect_list(F.struct("piece", F.col("entries")[0].alias("text"))))
    cut = requests.where(F.col("piece").isNotNull()).groupBy(*keys, "first").agg(pieces.alias("pieces"))
    return whole.select(*keys, (F.col("first") + F.col("position")).alias("entry"), "text") \
        .union(cut.select(*keys, "first", F.array_join("pieces.text", "")))


def request_entries(requests: DataFrame) -> DataFrame:
    """One row per staged entry: ``index_name, op, doc_id, body, request, entry``.

    ``op`` is ``index`` or ``delete``; ``doc_id`` is the action's ``_id``
    (null when none was given) and ``body`` is null for deletes. ``request``
    and ``entry`` sort in the order in which entries are sent.
    """
    return entry_texts(requests).select(
        "index_name", "op", *_id_and_body("text", "op"), F.struct("load", "part", "request").alias("request"), "entry")


def _id_and_body(text: str, op: str) -> tuple[Column, Column]:
    """``doc_id`` and ``body`` of an entry's text."""
    action = F.from_json(F.substring_index(text, "\n", 1), "map<string,struct<_id:string>>")
    body = F.substring_index(F.substring_index(text, "\n", 2), "\n", -1)
    return action[F.col(op)]["_id"].alias("doc_id"), F.when(F.col(op) == "index", body).alias("body")


def read_item_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log of all items that loads from ``folder`` sent to an index, in the
    form that ``arbor.operators.load_log`` reads.

    ``load_id`` and ``request_id`` are texts that sort in the order of sending.
    Documents sent without an id have a null ``doc_id``.
    """
    items = spark.read.schema(ITEMS).parquet(f"{folder}/{ITEM_LOG}")
    return items.select("load_id", "request_id", "attempt", "action", *_id_and_body("entry", "action"), "status", "error")


def index_state(entries: DataFrame, actions: str | None = None) -> DataFrame:
    """What an index holds after replaying staged entries in order: for each
    ``(index_name, doc_id)`` the body of its last action, unless that action
    is a delete. The column ``actions``, if named, counts the document's entries."""
    last = F.max_by(F.struct("op", "body"), F.struct("request", "entry"))
    with_id = entries.filter(F.col("doc_id").isNotNull())
    state = with_id.groupBy("index_name", "doc_id").agg(last.alias("__last"), *([F.count(F.lit(1)).alias(actions)] if actions else []))
    return state.filter(F.col("__last.op") == "index") \
        .select("index_name", "doc_id", F.col("__last.body").alias("body"), *([actions] if actions else []))
