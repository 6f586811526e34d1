"""Bulk-loading a DataFrame into a search index.

The requests of a load are first staged in a Parquet table, cut into small rows
so that neither writing nor reading them holds many requests in memory. Spark's
commit protocol settles retried and speculative tasks, so a load is staged
exactly once on any storage. With the ``url`` of an index the staged requests
are then sent from the executors. Entries that carry a document id replace or
delete that document, so sending one twice changes nothing.
"""

from __future__ import annotations

import time
import uuid
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.runtime import ship_package
from arbor.sinks.batch_plan import action_line
from arbor.sinks.bulk import BulkLimits, HttpTransport, Packer, RefusedItems, send_with_retries
from arbor.sinks.staged import ITEM_LOG, ITEMS, REQUESTS, STAGING_OPTIONS, entry_texts, read_requests, read_staged_requests

#: Spark reads some thousand rows of a Parquet table at once.
_PIECE = BulkLimits(max_bytes=2 * 1024)
#: Entries of more bytes are cut into texts of at most so many characters, so that
#: the size of a document does not matter until it is read back.
_LONG_ENTRY, _CUT = 1024 * 1024, 16 * 1024
_ROWS_AT_ONCE = 500

_ITEM_FIELDS = pa.schema([("load_id", pa.string()), ("request_id", pa.string()), ("action", pa.string()), ("attempt", pa.int32()),
                          ("entry", pa.string()), ("status", pa.int32()), ("error", pa.string()), ("failed", pa.bool_())])


def _load_id() -> str:
    """A name for one load; names sort in time order."""
    return f"{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def _stage(index: str, op: str, load: str, limits: BulkLimits):
    def stage(batches):
        part, requests, rows = TaskContext.get().partitionId(), Packer(limits), Packer(_PIECE)
        for batch in batches:
            heads, starts, last = [], [], None
            for at, (size, piece) in enumerate(zip(batch.column("size").to_pylist(), batch.column("piece").to_pylist())):
                if not piece:
                    requests.add(size)
                row = requests.batch, rows.add(size), piece
                if row != last:
                    heads.append((requests.batch, requests.docs - 1, piece))
                    starts.append(at)
                    last = row
            if not heads:
                continue
            n, (request, first, pieces) = len(heads), zip(*heads)
            entries = pa.ListArray.from_arrays(pa.array([*starts, batch.num_rows], pa.int32()), batch.column("text"))
            yield from pa.table({"load": [load] * n, "part": [part] * n, "request": request, "first": first, "index_name": [index] * n,
                                 "op": [op] * n, "entries": entries, "piece": pa.array(pieces, pa.int32())}).to_batches(_ROWS_AT_ONCE)
    return stage


def _is_settled(action: str, status: int | None) -> bool:
    """Whether the index is as the item wants it; a missing document needs no delete."""
    return status is not None and (status < 300 or (action == "delete" and status == 404))


def _send(url: str, limits: BulkLimits):
    def send(batches):
        attempts = []
        transport = HttpTransport(url, record=lambda entries, answers: attempts.append((entries, answers)))
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("load_id", "request_id", "action", "entry"))))
        for (load, request, action), group in groupby(rows, key=itemgetter(0, 1, 2)):
            attempts.clear()
            try:
                send_with_retries(transport, [row[3] for row in group], limits)
            except RefusedItems:
                pass  # logged as failed, which fails the load when all requests were tried
            for number, (entries, answers) in enumerate(attempts):
                last = number == len(attempts) - 1
                yield pa.RecordBatch.from_pylist(
                    [{"load_id": load, "request_id": request, "action": action, "attempt": number, "entry": entry, "status": status,
                      "error": error, "failed": last and not _is_settled(action, status)} for entry, (status, error) in zip(entries, answers)],
                    _ITEM_FIELDS)
    return send


def bulk_requests(docs: DataFrame, index: str, *, body: str = "body", doc_id: str | None = None,
                  limits: BulkLimits = BulkLimits(), op: str = "index", load: str | None = None) -> DataFrame:
    """``docs`` cut into bulk requests for ``index``, to be staged before they are
    sent (see ``load_documents`` for the arguments, ``staged.REQUESTS`` for the rows)."""
    ship_package(docs.sparkSession)
    action = action_line(index, F.col(doc_id) if doc_id is not None else F.lit(None), op)
    entry = F.concat(action, F.lit("\n"), *([] if op == "delete" else [F.col(body), F.lit("\n")]))
    entries = docs.select(entry.alias("entry")).withColumn("size", F.octet_length("entry"))
    is_long = F.col("size") > _LONG_ENTRY
    cut = F.regexp_extract_all("entry", F.lit(f"(?s).{{1,{_CUT}}}"), F.lit(0))
    pieces = entries.select("size", is_long.alias("is_long"), F.posexplode(F.when(is_long, cut).otherwise(F.array("entry"))).alias("piece", "text"))
    return pieces.select("text", "size", F.when(F.col("is_long"), F.col("piece")).alias("piece")).mapInArrow(_stage(index, op, load or _load_id(), limits), REQUESTS)


def send_requests(requests: DataFrame, url: str, limits: BulkLimits, log: str) -> None:
    """Send the staged requests of one load to the index at ``url`` from the
    executors and append every item of every attempt to the log in the folder
    ``log`` (see ``staged.read_item_log``).

    Fails after all requests were tried if the index refused items or kept
    rejecting them. A task that Spark repeats sends its requests again; the log
    has the attempts of the one that counted."""
    ship_package(requests.sparkSession)
    load = _load_id()
    whole = entry_texts(requests).repartition("load", "part", "request").sortWithinPartitions("load", "part", "request", "entry")
    entries = whole.select(F.lit(load).alias("load_id"), F.format_string("%s-%06d-%06d", F.lit(load), "part", "request").alias("request_id"),
                              F.col("op").alias("action"), F.col("text").alias("entry"))
    path = f"{log}/{ITEM_LOG}"
    entries.mapInArrow(_send(url, limits), ITEMS).write.mode("append").parquet(path)
    failed = requests.sparkSession.read.schema(ITEMS).parquet(path).where((F.col("load_id") == load) & F.col("failed"))
    count, first = failed.agg(F.count(F.lit(1)), F.min(F.concat_ws(" ", "status", "error"))).first()
    if count:
        raise RuntimeError(f"{count} documents were refused or rejected after retries, one with: {first}")


def load_documents(docs: DataFrame, index: str, path: str, *, body: str = "body", doc_id: str | None = None,
                   url: str | None = None, limits: BulkLimits = BulkLimits(), op: str = "index") -> None:
    """Stage ``docs`` (a compact JSON ``body`` column and an optional id
    column) as bulk requests for ``index`` in the table ``path`` and, with
    ``url``, send them. With ``op="delete"`` only the id column is used and
    every row becomes a delete action. Fails if the index refuses items or
    keeps rejecting them.

    A request is sent again when its connection breaks. Documents without an id
    can then be in the index twice; give an id where that matters."""
    load = _load_id()
    bulk_requests(docs, index, body=body, doc_id=doc_id, limits=limits, op=op, load=load) \
        .write.mode("append").options(**STAGING_OPTIONS).parquet(path)
    if url is not None:
        send_requests(read_requests(docs.sparkSession, path).where(F.col("load") == load), url, limits, path)


def delete_documents(ids: DataFrame, index: str, folder: str, *, doc_id: str = "doc_id",
                     url: str | None = None, limits: BulkLimits = BulkLimits()) -> None:
    """Send a delete action for every id in ``ids`` (staged under ``folder``)."""
    load_documents(ids, index, folder, doc_id=doc_id, url=url, limits=limits, op="delete")


def index_rows(rows: DataFrame, index: str, folder: str, *, doc_id: str | None = None, id_only: bool = False,
               url: str | None = None, limits: BulkLimits = BulkLimits()) -> DataFrame:
    """Bulk-load every row of ``rows`` as one JSON document and return the
    rows as the index received them. With ``id_only`` the column ``doc_id``
    names the document without being part of it.

    The returned DataFrame parses the staged requests with the rows' schema,
    so the upstream plan runs once: for the load.
    """
    fields = rows.drop(doc_id) if id_only else rows
    body = F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields.columns])).alias("body")
    cols = [body] if doc_id is None else [F.col(f"`{doc_id}`").alias("doc_id"), body]
    load_documents(rows.select(*cols), index, folder, doc_id=None if doc_id is None else "doc_id", url=url, limits=limits)
    sent = read_staged_requests(rows.sparkSession, folder).filter(F.col("op") == "index")
    return sent.select(F.from_json("body", fields.schema).alias("d")).select("d.*")
