"""Linked pairs within families of sets that have most members in common.

In a large family, comparing all pairs costs the square of its size. Here each
set is described by its difference ``D`` to the family's core, itself one of
the sets. The difference of two sets is that of their ``D``, so with

    slack(A) = |A| - 7 |D(A)|

two sets are linked (they differ in at most a seventh of their summed sizes)
exactly if ``D(A)`` and ``D(B)`` share ``-(slack(A) + slack(B)) / 14`` members
or more. The core has the greatest slack. Every pair for which this bound is
zero or less is therefore linked through the core, and all others share some of
the members of ``D`` that are rare in the family. A member of ``D(B)`` is only
looked up by sets with so little slack that ``B``, from this member on, has
enough others left to share. What a set alone has changed is never shared, so
members of a family that are linked with nothing meet hardly any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbor.llm.scratch import write_out


def core_differences(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Differences of sets to the core of their families.

    ``families`` has rows ``(core, node)``, ``sets`` has ``(node, shingles)``.
    Returns ``core``, ``node``, ``n_core``, ``slack`` and ``differs``, the
    shingles that only one of both has.
    """
    cores = sets.select(F.col("node").alias("core"), F.col("shingles").alias("of_core"))
    both = families.where("core <> node").join(cores, "core").join(sets, "node")
    differs = F.concat(F.array_except("shingles", "of_core"), F.array_except("of_core", "shingles"))
    both = both.select("core", "node", F.size("of_core").cast("bigint").alias("n_core"), F.size("shingles").alias("n"), differs.alias("differs"))
    return both.select("core", "node", "n_core", (F.col("n") - 7 * F.size("differs")).cast("bigint").alias("slack"), "differs")


def links_to_cores(differences: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between sets and the cores of their families."""
    return differences.where("slack + n_core >= 0").select(F.col("core").alias("a"), F.col("node").alias("b"))


def far_pairs(differences: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that may be linked though not both are with the core.

    ``differences`` also has each set's ``component``; pairs within one are
    left out. No linked pair of two components is missing.
    """
    split = (differences.groupBy("core").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                             F.min(F.col("slack") + F.col("n_core")).alias("least"))
             .where("low < high and least < 0").select("core"))
    members = differences.join(split, "core").select("core", "node", "component", "n_core", "slack", F.explode("differs").alias("member"))
    shared = members.groupBy("core", "member").agg(F.count("*").alias("frequency")).where("frequency > 1")
    # All sets of a family order their members alike, the rarest first; ``rest`` counts those from here on.
    rest = F.row_number().over(Window.partitionBy("core", "node").orderBy(F.desc("frequency"), F.desc("member")))
    members = (members.join(shared, ["core", "member"]).withColumn("rest", rest.cast("bigint"))
               .withColumn("least_slack", F.expr("-slack - 14 * rest")).withColumn("width", F.expr("greatest(7, n_core div 4)")))
    members = write_out(members.drop("frequency", "rest"), "family-members")

    band = "cast(floor({} / width) as bigint)"
    most = "least(slack, -n_core - 1)"
    near = (members.where(f"least_slack <= {most}")
            .withColumn("band", F.explode(F.expr(f"sequence({band.format('least_slack')}, {band.format(most)})"))).alias("near"))
    far = members.where("slack < -n_core").withColumn("band", F.expr(band.format("slack"))).alias("far")
    return (near.join(far, ["core", "member", "band"])
            .where("far.slack >= near.least_slack and near.slack >= far.least_slack and near.component <> far.component "
                   "and (far.slack < near.slack or far.slack = near.slack and far.node < near.node)")
            .select(F.least("near.node", "far.node").alias("a"), F.greatest("near.node", "far.node").alias("b")).distinct())


def as_lists(values: np.ndarray, begin: np.ndarray) -> pa.Array:
    """Arrow lists of 64-bit numbers, one per set."""
    return pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(values.view(np.int64)))
