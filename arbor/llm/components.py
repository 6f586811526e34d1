"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbor.llm.scratch import write_out


def connected_components(links: DataFrame) -> DataFrame:
    """Label both ends of all links ``(a, b)`` with the smallest node that
    they reach: ``node``, ``component``.

    In each round every node joins its smallest neighbour. Links then lead
    from group to group, and those inside a group are gone, so the table of
    links shrinks quickly.
    """
    links = write_out(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    labels = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    labels = write_out(labels.withColumn("component", F.col("node")), "labels")
    while not links.isEmpty():
        smallest = write_out(links.groupBy(F.col("b").alias("from")).agg(F.min("a").alias("to")), "smallest-neighbours")
        moved = labels.join(smallest, labels["component"] == smallest["from"], "left")
        labels = write_out(moved.select("node", F.coalesce("to", "component").alias("component")), "labels")
        for end in ("a", "b"):
            links = links.join(smallest.select(F.col("from").alias(end), "to"), end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
        links = write_out(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    return labels
