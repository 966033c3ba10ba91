from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringdesk.llm import embedding_duplicates, tiles
from ringdesk.llm.embedding_duplicates import LSHParams, find_embedding_duplicate_groups
from tests.llm.corpus import label_connected_components
from tests.support import assert_rows_equal


def make_embeddings_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.withColumns(
        {name: F.lit(name) for name in ("key", "digest", "node", "kept")}
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_groups_match_brute_force_when_clusters_span_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(200, 32))
    dense_cluster = centres[0] + rng.normal(size=(150, 32)) * 0.02
    near_threshold = (
        np.repeat(centres[1:21], 8, axis=0) + rng.normal(size=(160, 32)) * 0.23
    )
    duplicates = np.vstack([dense_cluster[:5], 3 * centres[:30]])
    vectors = rng.permutation(
        np.vstack([centres, dense_cluster, near_threshold, duplicates])
    )

    adjacency = normalise_vectors(vectors) @ normalise_vectors(vectors).T >= 0.95
    labels = label_connected_components(len(vectors), zip(*np.nonzero(adjacency)))
    expected = [
        (i, adjacency[i].sum() - 1, label, i == label) for i, label in enumerate(labels)
    ]
    assert_rows_equal(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, enumerate(vectors.tolist()))
        ),
        expected,
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 16)
    pair_counts = []
    original_fill_tiles = tiles.fill_tiles

    def fill_tiles_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_fill_tiles(pairs, *args)

    monkeypatch.setattr(tiles, "fill_tiles", fill_tiles_spy)
    vectors = 1 + np.random.default_rng(2).normal(size=(3200, 8)) * 0.001
    groups = find_embedding_duplicate_groups(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    assert_rows_equal(groups, [(i, 3199, 0, i == 0) for i in range(3200)])
    assert pair_counts[0] < 1000


@pytest.mark.parametrize("count", [100, 10**6])
def test_lsh_collision_rate_at_threshold_matches_target_recall(count):
    rng = np.random.default_rng(1)
    vectors = normalise_vectors(rng.normal(size=(2000, 64)))
    orthogonal = rng.normal(size=(2000, 64))
    orthogonal = normalise_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    lsh = LSHParams.plan(count, 0.95, miss=0.05)
    neighbours = 0.95 * vectors + math.sqrt(1 - 0.95**2) * orthogonal
    has_collision = (lsh.buckets(vectors, 0) == lsh.buckets(neighbours, 0)).any(axis=1)
    assert has_collision.mean() == pytest.approx(0.95, abs=0.025)


def test_handles_edge_case_vectors(spark, salted):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    cases = [
        ((i, vector), (0, i, True)) for i, vector in enumerate(invalid_vectors * 2)
    ]
    cases += [
        *[((20, [1.0, 0.0]), (4, 20, True))] * 2,
        ((21, [1e300, -0.0]), (4, 20, False)),
        ((22, [1e-300, 0.0]), (4, 20, False)),
        ((None, [1.0, -0.0]), (4, 20, False)),
        ((23, [-1.0, 0.0]), (0, 23, True)),
        ((23, [1.0, 0.0, 0.0]), (0, 23, True)),
        ((None, [1.0] * 4096), (0, None, True)),
    ]
    groups = find_embedding_duplicate_groups(
        make_embeddings_df(spark, [row for row, _ in cases])
    )
    assert_rows_equal(groups, [(row[0], *expected) for row, expected in cases])
