"""Count similarity links in dense vector clusters without pairwise comparisons.

Angular distance satisfies the triangle inequality. If the angle between two centroids plus both
radii is within the threshold angle, every vector in one cluster links to every vector in the
other. The cost is linear in the cluster size rather than quadratic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, alias_columns
from ringdesk.llm.columns import let
from ringdesk.operators.joins import lookup
from ringdesk.sources.scratch import materialize, materialize_table

# Maximum radius of a cluster's core, as a fraction of the threshold angle.
CORE_RADIUS = 0.45
# Rounding tolerance in radians. Pairs within this margin of the limit use exact cosine similarity.
ANGLE_MARGIN = 1e-6


def find_cores(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Return the nodes near the centroid of their `group`, and a `core` summary of them per group.

    Both results set the `is_core` field of `group`, so each core is treated as a separate group.
    """
    members = members.withColumn(
        "group", F.col("group").withField("is_core", F.lit(True))
    )
    members = materialize_table(
        members.withColumn("vector", _normalize(F.col("vector")))
    )
    centroids = materialize(
        members.select("group", F.posexplode("vector").alias("axis", "part"))
        .groupBy("group", "axis")
        .agg(F.sum("part").alias("part"))
        .groupBy("group")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "part"))).part.alias("centre")
        )
        .withColumn("centre", _normalize(F.col("centre")))
    )
    with_centroids = lookup(members, centroids, ["group"], "inner")
    core_members = materialize(
        with_centroids.select("node", "group", "copies", _angle("vector", "centre"))
    )
    core_members = core_members.filter(
        F.col("angle") <= CORE_RADIUS * math.acos(threshold) - ANGLE_MARGIN
    )
    cores = core_members.groupBy("group").agg(
        *alias_columns(
            radius=F.max("angle"), rows=F.sum("copies"), anchor=F.min("node")
        )
    )
    core = F.struct("centre", "radius", "rows", "anchor").alias("core")
    return core_members.drop("angle"), materialize(
        cores.join(centroids, "group").select("group", core)
    )


def link_core_pairs(
    pairs: DataFrame, core_members: DataFrame, cores: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Resolve fully linked pairs of block-partitioned groups, such as a core paired with itself.

    Returns the remaining pairs, and rows of `node`, its `links` count and a connected `anchor`.
    """
    for side in ("one", "other"):
        pairs = pairs.withColumn(f"{side}_id", F.col(side).id)
        pairs = lookup(pairs, cores.toDF(f"{side}_id", f"{side}s"), [f"{side}_id"])
    left_core = F.col("ones")
    right_core = F.col("others")
    max_angle = (
        _angle(left_core.centre, right_core.centre)
        + left_core.radius
        + right_core.radius
    )
    is_fully_linked = F.coalesce(
        max_angle <= math.acos(threshold) - ANGLE_MARGIN, F.lit(False)
    )
    pairs = materialize(pairs.withColumn("whole", is_fully_linked))

    linked_pairs = pairs.filter("whole")
    neighbours = linked_pairs.select(
        "one_id", right_core.rows, right_core.anchor
    ).union(
        linked_pairs.filter("one != other").select(
            "other_id", left_core.rows, left_core.anchor
        )
    )
    neighbour_totals = (
        neighbours.toDF("group", "rows", "anchor")
        .groupBy("group")
        .agg(*alias_columns(rows=F.sum("rows"), anchor=F.min("anchor")))
    )
    members = lookup(core_members, neighbour_totals, ["group"], "inner")
    links = members.select(
        "node", (F.col("rows") - F.col("copies")).alias("links"), "anchor"
    )
    anchor_edges = linked_pairs.select(left_core.anchor, F.lit(0), right_core.anchor)
    return pairs.filter("NOT whole").select("one", "other"), links.union(anchor_edges)


def _dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    products = F.zip_with(left, right, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _angle(left: ColumnOrName, right: ColumnOrName) -> Column:
    cosine = let(
        _dot(left, right),
        lambda dot: F.when(F.abs(dot) > 1, F.sign(dot)).otherwise(dot),
    )
    return F.acos(cosine).alias("angle")


def _normalize(vector: Column) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda denom: F.transform(values, lambda x: F.try_divide(x, denom))
        )

    scaled = divide(vector, F.greatest(F.array_max(vector), -F.array_min(vector)))
    return let(scaled, lambda values: divide(values, F.sqrt(_dot(values, values))))
