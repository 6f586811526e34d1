"""Jobs over landed JSON Lines (table ``entity_lines``: file, line_no, value)."""

from __future__ import annotations

from arbor.sources import landing
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir


def lines(spark, warehouse_dir):
    return read_table(spark, warehouse_dir, "entity_lines")


def json_key_kinds(spark, warehouse_dir):
    """For every key of the landed objects, the JSON kinds it takes and on how many lines."""
    return landing.key_kinds(lines(spark, warehouse_dir))


def landing_file_audit(spark, warehouse_dir):
    """Per landed file: empty, unparseable and good lines."""
    return landing.file_audit(lines(spark, warehouse_dir))


def repeated_landed_lines(spark, warehouse_dir):
    """Line texts that occur more than once, within or across files."""
    return landing.repeated_lines(lines(spark, warehouse_dir))


def ingest_entity_lines(spark, warehouse_dir, out_dir: str | None = None):
    """Parse landed lines into typed entity rows written partitioned by type,
    with bad lines quarantined; returns the written rows."""
    out_dir = out_dir or new_run_dir(spark, "ingest_entity_lines")
    return landing.ingest_entity_lines(lines(spark, warehouse_dir), out_dir)


def scan_landed_entities(spark, warehouse_dir):
    """All landed lines as one table with a column for every key, bad lines kept as text."""
    return landing.scan_lines(lines(spark, warehouse_dir))
