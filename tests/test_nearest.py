"""Check the nearest-site search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from ringdesk.functions.geo import AXES
from ringdesk.operators import nearest
from tests.support import frame, count_shuffled_rows, run_with_stage_metrics

SCHEMA = {"id": "bigint", **dict.fromkeys(AXES, "double")}


@pytest.mark.parametrize("sites_per_tile", [7, 4096])
def test_search_is_exact_and_shuffles_dense_sites_once(
    spark, monkeypatch, sites_per_tile
):
    monkeypatch.setattr(nearest, "SITES_PER_TILE", sites_per_tile, raising=False)
    rng = np.random.default_rng(3)
    sites = rng.normal(size=(6000, 3)) * rng.choice([1, 300, 100_000], size=(6000, 1))
    points = np.vstack(
        [sites[:5], sites[5:60] + rng.normal(size=(55, 3)), [[6e6, 0, -1e6]]]
    )
    dfs = [
        frame(spark, [(i, *xyz) for i, xyz in enumerate(coords)], SCHEMA)
        for coords in (points, np.vstack([sites, sites[:5]]))
    ]
    actual, stages = run_with_stage_metrics(
        spark, lambda: nearest.find_nearest_sites(*dfs, "id", 0.05)
    )
    distances_m = np.linalg.norm(points[:, None] - sites, axis=2)
    expected = np.argwhere(
        distances_m <= distances_m.min(axis=1, keepdims=True) + 0.05
    ).tolist()
    assert (
        sorted([row["point"]["id"], row["site"]["id"]] for row in actual.to_pylist())
        == expected
    )
    assert count_shuffled_rows(stages) < 1.5 * len(sites)


@pytest.mark.parametrize("count", [2000, 20_000])
def test_search_probes_about_two_tiles_per_point_at_any_density(
    spark, monkeypatch, count
):
    join_inputs = []
    original_salted_join = nearest.salted_join

    def spy_salted_join(df, *args, **kwargs):
        join_inputs.append(df)
        return original_salted_join(df, *args, **kwargs)

    monkeypatch.setattr(nearest, "SITES_PER_TILE", 128)
    monkeypatch.setattr(nearest, "salted_join", spy_salted_join)
    plane_basis = np.array([[0.96, -0.28, 0], [0.07, 0.26, 0.96]])
    all_coords = (
        np.random.default_rng(5).uniform(0, 50_000, size=(300 + count, 2)) @ plane_basis
    )
    points, sites = all_coords[:300], all_coords[300:]
    dfs = [
        frame(spark, [(i, *xyz) for i, xyz in enumerate(coords)], SCHEMA)
        for coords in (points, sites)
    ]
    actual = (
        nearest.find_nearest_sites(*dfs, "id").select("point.id", "site.id").collect()
    )
    expected = [np.linalg.norm(sites - point, axis=1).argmin() for point in points]
    assert sorted(map(tuple, actual)) == list(enumerate(expected))
    assert sum(len(row.bounds) for row in join_inputs[0].collect()) < 2.5 * len(points)
