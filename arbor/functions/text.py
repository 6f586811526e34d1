"""Column functions on text values.

Unicode compatibility normalisation (NFKC) has no built-in Spark expression,
so it runs as a vectorised pandas UDF. Callers apply it to distinct values
after aggregation, which keeps the Python work proportional to the number of
distinct values rather than rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arbor.runtime import ship_package


def _normal_form(value: str | None) -> str | None:
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).split()).lower()


@F.pandas_udf(StringType())
def _normalize_series(values: pd.Series) -> pd.Series:
    return values.map(_normal_form, na_action="ignore")


def normalize_facet_value(column: Column) -> Column:
    """NFKC form, outer white space removed, inner runs of white space
    collapsed to one space, then lower-cased."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        ship_package(spark)
    return _normalize_series(column)
