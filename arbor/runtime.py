"""Making this package importable by Python workers.

The pandas UDF, the batch planner and the bulk-index writer run Python on
executors, where the functions are looked up by module. When the package is
not installed on the executors, ``ship_package`` zips it once per Spark
context and adds it with ``SparkContext.addPyFile``, as ``--py-files`` would.
"""

from __future__ import annotations

import os
import threading
import zipfile

from pyspark.sql import SparkSession

from arbor.workspace import new_run_dir

_lock = threading.Lock()
_shipped: set[str] = set()


def _local_path(uri: str) -> str | None:
    """A POSIX path for ``file:`` or scheme-less locations, else None."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return None
    return uri


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path (once)."""
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        folder = _local_path(new_run_dir(spark, "python"))
        if folder is None:
            import tempfile
            folder = tempfile.mkdtemp(prefix="arbor-python-")
        os.makedirs(folder, exist_ok=True)
        target = os.path.join(folder, "arbor.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(package):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(package)))
        sc.addPyFile(target)
        _shipped.add(key)
