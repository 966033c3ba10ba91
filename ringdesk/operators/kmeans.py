"""Two-dimensional k-means, fitted for any number of groups at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import hashed_uniform, alias_columns
from ringdesk.operators.joins import lookup, prepare_join
from ringdesk.operators.rows import union_by_name
from ringdesk.sources.scratch import materialize

# Centroids are rounded so that results do not depend on floating-point summation order.
DECIMALS = 9
MAX_ITERATIONS = 200


def fit_centroids(
    points: DataFrame, group_key: str, k: int, tolerance: float = 0.01, seed: int = 0
) -> DataFrame:
    """Fit k-means per group, returning `centres` as a sorted array of (x, y) and cluster `sizes`.

    `points` has the columns `x` and `y`. A group gets `k` centroids, or one per distinct point if
    it has fewer. Each Lloyd iteration is a join and an aggregation over all points. A group has
    converged once updating its centroids would reduce its squared error by a fraction of at most
    `tolerance`, and is then excluded from later iterations.
    """
    weighted_points = materialize(
        points.groupBy(group_key, "x", "y").agg(F.count("*").alias("weight"))
    )
    centroids = materialize(_init_centroids(weighted_points, group_key, k, seed))
    join_points = prepare_join(weighted_points, centroids, [group_key], "inner")
    converged = []
    for _ in range(MAX_ITERATIONS):
        result = materialize(
            _run_lloyd_iteration(join_points(centroids), group_key, k, tolerance)
        )
        converged.append(result.filter("settled").select(group_key, "centres", "sizes"))
        centroids = result.filter("NOT settled").select(
            group_key, F.col("moved").alias("centres")
        )
        if centroids.isEmpty():
            return union_by_name(*converged)
    raise RuntimeError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def nearest_centroid(k: int) -> Column:
    """Return the squared `distance` from (x, y) to the nearest of `centres`, and its `index`.

    Ties go to the lowest index.
    """

    def build_candidate(index: int) -> Column:
        centroid = F.get("centres", index)
        dx = F.col("x") - centroid.x
        dy = F.col("y") - centroid.y
        candidate = F.struct(
            *alias_columns(distance=dx * dx + dy * dy, index=F.lit(index))
        )
        return F.when(centroid.isNotNull(), candidate)

    return F.least(*map(build_candidate, range(k))) if k > 1 else build_candidate(0)


def _run_lloyd_iteration(
    points: DataFrame, group_key: str, k: int, tolerance: float
) -> DataFrame:
    """Run one iteration of Lloyd's algorithm.

    Returns, per group, the non-empty `centres`, their cluster `sizes`, the updated centroids
    (`moved`) and a convergence flag (`settled`).
    """
    weight = F.col("weight")

    def mean(axis: str) -> Column:
        return F.round(F.sum(weight * F.col(axis)) / F.sum(weight), DECIMALS)

    def to_point(x: Column, y: Column) -> Column:
        return F.struct(*alias_columns(x=x, y=y))

    is_wide = F.max("x") - mean("x") > F.max("y") - mean("y")
    edge = F.when(is_wide, to_point(F.max("x"), mean("y"))).otherwise(
        to_point(mean("x"), F.max("y"))
    )
    clusters = (
        points.withColumn("nearest", nearest_centroid(k))
        .groupBy(group_key, F.get("centres", "nearest.index").alias("old"))
        .agg(
            *alias_columns(
                size=F.sum(weight), error=F.sum(weight * F.col("nearest.distance"))
            ),
            *alias_columns(
                new=to_point(mean("x"), mean("y")),
                edge=edge,
                wanted=F.max(F.size("centres")),
            ),
        )
    )
    error_reduction = F.col("size") * sum(
        (F.col(f"new.{axis}") - F.col(f"old.{axis}")) ** 2 for axis in "xy"
    )
    num_empty = (F.max("wanted") - F.count("*")).cast("int")
    # Reseed the centroids of empty clusters at the edge of the cluster with the largest error.
    reseeded = F.array_repeat(F.max(F.struct("error", "edge")).edge, num_empty)
    non_empty = F.sort_array(F.collect_list(F.struct("old", "size")))
    return clusters.groupBy(group_key).agg(
        *alias_columns(
            centres=non_empty.getField("old"), sizes=non_empty.getField("size")
        ),
        F.sort_array(F.concat(F.collect_list("new"), reseeded)).alias("moved"),
        (
            (num_empty == 0)
            & (F.sum(error_reduction) <= tolerance * F.sum("error") + 1e-12)
        ).alias("settled"),
    )


def _init_centroids(points: DataFrame, group_key: str, k: int, seed: int) -> DataFrame:
    """Initialise centroids with k-means++, favouring points far from those already chosen."""

    def sample_point(index: int, sampling_weight: Column) -> Column:
        """Sample one point in proportion to `sampling_weight`; empty array if all weights are 0."""
        log_uniform = F.log(hashed_uniform("x", "y", F.lit(index), seed=seed))
        return F.array_compact(
            F.array(
                F.max_by(F.struct("x", "y"), F.try_divide(log_uniform, sampling_weight))
            )
        )

    centroids = points.groupBy(group_key).agg(
        sample_point(0, F.col("weight")).alias("centres")
    )
    for index in range(1, k):
        sampled = sample_point(
            index, F.col("weight") * nearest_centroid(index).distance
        )
        centroids = (
            lookup(points, centroids, [group_key], "inner")
            .groupBy(group_key)
            .agg(F.sort_array(F.concat(F.first("centres"), sampled)).alias("centres"))
        )
    return centroids
