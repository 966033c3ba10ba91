from __future__ import annotations

from ringdesk.operators import kmeans
from tests.support import frame


def test_initial_centroids_include_all_distant_outliers(spark):
    outliers = [(-1e6, 0.0), (0.5, 1e6), (1e6, 0.0)]
    dense_cluster = [(i % 100 / 100, i // 100 / 100) for i in range(10_000)]
    schema = {"zone": "bigint", "x": "double", "y": "double", "weight": "bigint"}
    points_df = frame(
        spark, [(1, x, y, 1) for x, y in [*dense_cluster, *outliers]], schema
    )
    centroids = kmeans._init_centroids(points_df, "zone", k=4, seed=0).first().centres
    assert len(centroids) == 4 and set(outliers) < set(map(tuple, centroids))
