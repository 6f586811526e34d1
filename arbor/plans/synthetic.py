"""Jobs that generate synthetic hierarchies sized or shaped by existing tables.

Rows are written to a folder, as Parquet or JSON Lines, and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from arbor.sources import synthetic
from arbor.sources.warehouse import read_table
from arbor.workspace import new_run_dir


def _study_count(spark, warehouse_dir) -> int:
    return read_table(spark, warehouse_dir, "studies").count()


def _stored(df: DataFrame, folder: str, fmt: str) -> DataFrame:
    synthetic.write_generated(df, folder, fmt)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(folder)


def generate_by_level(spark, warehouse_dir, out_dir: str | None = None, seed: int = synthetic.DEFAULT_SEED,
                      fmt: str = "parquet", fanout: int = synthetic.FANOUT, values: synthetic.Values = synthetic.VALUES):
    """Generate one study per ``studies`` row, and ``fanout`` children per
    parent, level by level and write them."""
    df = synthetic.generate_by_level(spark, _study_count(spark, warehouse_dir), seed, fanout, values)
    return _stored(df, out_dir or new_run_dir(spark, "generate_by_level"), fmt)


def generate_by_subtree(spark, warehouse_dir, out_dir: str | None = None, seed: int = synthetic.DEFAULT_SEED,
                        fmt: str = "parquet", fanout: int = synthetic.FANOUT, values: synthetic.Values = synthetic.VALUES):
    """Generate the same hierarchy in pre-order, tagged by study, and write it."""
    df = synthetic.generate_by_subtree(spark, _study_count(spark, warehouse_dir), seed, fanout, values)
    return _stored(df, out_dir or new_run_dir(spark, "generate_by_subtree"), fmt)


def generate_like_tables(spark, warehouse_dir, out_dir: str | None = None, seed: int = synthetic.DEFAULT_SEED,
                         fmt: str = "parquet", children: tuple[DataFrame, DataFrame] | None = None, values: DataFrame | None = None):
    """Generate a hierarchy for load tests with the shape and the attribute
    values of ``studies``, ``patients`` and ``samples``, but none of their records.

    ``children`` (of studies and of patients) and ``values`` replace what is
    taken from the tables; see ``synthetic.generate_by_children``.
    """
    tables = [read_table(spark, warehouse_dir, name) for name in ("studies", "patients", "samples")]
    studies, patients = children or synthetic.children_in_tables(*tables)
    df = synthetic.generate_by_children(studies, patients, synthetic.values_in_tables(*tables) if values is None else values, seed)
    return _stored(df, out_dir or new_run_dir(spark, "generate_like_tables"), fmt)
