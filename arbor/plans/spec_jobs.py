"""Run a declarative job description: a model tree and a document spec.

The description has the shape::

    {"model_tree": {"nodes": [{"name", "children", "idField", "parentIdField"}]},
     "transformer": {"name", "output", "root", "root_facts": {...}}}

``output`` picks the sink: ``json`` writes JSON Lines, ``elasticsearch`` (or
``index``) bulk-loads the documents under the root id into an index named
after the transformer.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from arbor.model import Model, prefixed_name
from arbor.operators.documents import DocumentSpec, build_documents
from arbor.sinks import index_load, json_lines
from arbor.sinks.bulk import BulkLimits

INDEX_OUTPUTS = ("elasticsearch", "index")


def load_description(path: str) -> dict:
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def run_description(records: DataFrame, description: dict, target: str,
                    url: str | None = None, limits: BulkLimits = BulkLimits()) -> DataFrame:
    """Build the described documents from ``records`` and write them to
    ``target`` (a folder), and to the index at ``url`` if given. Returns the
    documents as written."""
    model = Model.from_nodes(description["model_tree"]["nodes"])
    spec = DocumentSpec.from_dict(description["transformer"])
    docs = build_documents(records, model, spec)
    if spec.output == "json":
        json_lines.write_json_lines(docs, target)
        return json_lines.read_json_lines(records.sparkSession, target, docs.schema)
    if spec.output in INDEX_OUTPUTS:
        id_col = prefixed_name(spec.root, model.links.id)
        return index_load.index_rows(docs, spec.name.lower(), target, doc_id=id_col,
                                       url=url, limits=limits)
    raise ValueError(f"unknown output {spec.output!r}")
