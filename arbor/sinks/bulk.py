"""Bulk requests for a search index.

An entry is an action line naming the index and, if given, the document id,
followed by the document line (a delete has none). Requests are runs of
entries, bounded by UTF-8 bytes and by entry count. Items the index rejects
for now are resent, up to a retry limit, after a wait.
"""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

MAX_BATCH_BYTES = 4 * 1024 * 1024
MAX_BATCH_DOCS = 10_000
MAX_RETRIES = 3
RETRY_WAIT_SECONDS = 10.0


@dataclass(frozen=True)
class BulkLimits:
    max_bytes: int = MAX_BATCH_BYTES
    max_docs: int = MAX_BATCH_DOCS
    retries: int = MAX_RETRIES
    wait_seconds: float = RETRY_WAIT_SECONDS


class Packer:
    """Greedy packing in input order. A batch never exceeds ``max_docs``
    entries, nor ``max_bytes`` unless it holds a single larger entry."""

    def __init__(self, limits: BulkLimits):
        self.limits = limits
        self.batch, self.docs, self.used = 0, 0, 0

    def fits(self, size: int) -> bool:
        return not self.docs or (self.docs + 1 <= self.limits.max_docs
                                 and self.used + size <= self.limits.max_bytes)

    def add(self, size: int) -> int:
        """Place an entry; returns its 0-based batch number."""
        if not self.fits(size):
            self.batch, self.docs, self.used = self.batch + 1, 0, 0
        self.docs += 1
        self.used += size
        return self.batch


def cut_requests(entries: Iterable[tuple[str, int]], limits: BulkLimits) -> Iterator[list[str]]:
    """Cut ``(entry text, UTF-8 bytes)`` pairs into requests."""
    packer, request = Packer(limits), []
    for text, size in entries:
        if not packer.fits(size):
            yield request
            request = []
        packer.add(size)
        request.append(text)
    if request:
        yield request


class RefusedItems(RuntimeError):
    """The index refused items for good; sending them again would not help."""


class HttpTransport:
    """Posts NDJSON to ``<url>/_bulk``; items with a retriable status or
    without an answer are reported as rejected, any other refusal fails the load.

    ``record`` is called after every attempt with its entries and the
    ``(status, error)`` of each, null status for no answer."""

    def __init__(self, url: str, timeout: float = 60.0, record: Callable[[list[str], list[tuple]], None] = lambda entries, answers: None):
        self.url = url.rstrip("/")
        self.timeout = timeout
        self.record = record

    def send(self, entries: list[str]) -> list[int]:
        """Send one request; returns the positions of rejected entries."""
        req = urllib.request.Request(
            f"{self.url}/_bulk", data="".join(entries).encode("utf-8"), method="POST",
            headers={"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                answer = json.loads(resp.read().decode("utf-8"))
        except OSError as err:
            self.record(entries, [(None, str(err))] * len(entries))
            return list(range(len(entries)))
        items = answer.get("items", [])
        unanswered = range(len(items), len(entries))
        rejected, refused, answers = [], [], []
        for pos, item in enumerate(items):
            action, result = next(iter(item.items()))
            status = result.get("status", 500)
            answers.append((status, str(result["error"]) if result.get("error") else None))
            if status == 429 or status >= 500:
                rejected.append(pos)
            elif status >= 400 and not (action == "delete" and status == 404):
                refused.append(f"{result.get('_id')}: {status} {result.get('error', '')}")
        self.record(entries, answers + [(None, "no answer")] * len(unanswered))
        if refused:
            raise RefusedItems(f"{len(refused)} items refused, first {refused[0]}")
        return [*rejected, *unanswered]


def send_with_retries(transport: HttpTransport, entries: list[str], limits: BulkLimits,
                      sleep: Callable[[float], None] = time.sleep) -> tuple[int, int]:
    """Send one request, resending only rejected entries up to ``retries``
    times. Returns ``(delivered, failed)``."""
    pending = list(entries)
    for attempt in range(limits.retries + 1):
        pending = [pending[i] for i in transport.send(pending)]
        if not pending:
            break
        if attempt < limits.retries:
            sleep(limits.wait_seconds)
    return len(entries) - len(pending), len(pending)
