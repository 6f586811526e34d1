"""Row helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK = 10_000


def expand_counts(df: DataFrame, count: str, chunk: int = _CHUNK) -> DataFrame:
    """Repeat each row ``count`` times (rows with a count below 1 vanish) and
    drop the count column.

    The expansion is done in two steps, so no array longer than ``chunk`` is
    ever built, however large a count is.
    """
    n = F.col(count).cast("long")
    pieces = df.filter(n >= 1).select("*", F.explode(F.sequence(F.lit(0).cast("long"),
                                                 F.ceil(n / chunk).cast("long") - 1)).alias("__c"))
    size: Column = F.least(F.lit(chunk).cast("long"), n - F.col("__c") * chunk).cast("int")
    out = pieces.select("*", F.explode(F.array_repeat(F.lit(True), size)).alias("__r"))
    return out.drop(count, "__c", "__r")
