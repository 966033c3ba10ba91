from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringdesk.llm import mixing
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_random_text,
)
from tests.support import frame


def compute_expected_rates(
    sizes: list[int], weights: list[float], volume: float, max_rate: float
) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining_budget = volume * sum(sizes) - sum(
            max_rate * sizes[i] for i in capped
        )
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            (
                max_rate * size
                if i in capped
                else remaining_budget * weights[i] / uncapped_weight
            )
            for i, size in enumerate(sizes)
        ]
        over_cap = {
            i for i, target in enumerate(targets) if target > max_rate * sizes[i]
        }
        if not over_cap:
            return targets
        capped |= over_cap


@pytest.mark.parametrize("volume", [0.5, 1.5, 1.99, 3.0])
def test_targets_match_iterative_redistribution(spark, volume):
    rng = random.Random(0)
    names = [
        *sorted(["", "B", "a", "é", "Ａ", "😀", *(f"s{i}" for i in range(30))]),
        None,
    ]
    sizes = [0, *(int(10 ** rng.uniform(1, 6)) for _ in names[1:])]
    sources_df = frame(
        spark, zip(names, sizes), {"source": "string", "source_size": "bigint"}
    )
    targets_df = mixing.compute_source_targets(
        sources_df, mixing.round_robin_weights([3, 1, 2]), volume, 2.0
    )
    expected = compute_expected_rates(
        sizes, ([3, 1, 2] * 13)[: len(sizes)], volume, 2.0
    )
    actual = {row.source: row.target for row in targets_df.collect()}
    assert actual == pytest.approx(dict(zip(names, expected)))


def test_targets_for_many_sources_are_distributed_across_partitions(spark, salted):
    sizes = [1 + i**2 % 997 for i in range(3000)]
    sources_df = spark.range(len(sizes)).selectExpr(
        "format_string('s%04d', id) AS source", "1 + id * id % 997 AS source_size"
    )
    targets_df = mixing.compute_source_targets(
        sources_df, mixing.round_robin_weights([3, 1, 2]), 1.5, 2.0
    )
    rows = sorted(targets_df.withColumn("task", F.spark_partition_id()).collect())
    expected = compute_expected_rates(sizes, [3, 1, 2] * 1000, 1.5, 2.0)
    assert [row.target for row in rows] == pytest.approx(expected)
    assert max(Counter(row.task for row in rows).values()) < len(sizes) / 2


def test_mix_approximates_source_targets_regardless_of_partitioning(spark, salted):
    rows = [
        (i, make_random_text(i, 1 + i % 20), "aab"[i % 3] if i % 10 else None)
        for i in range(4000)
    ]
    docs = documents(spark, rows)
    weight = mixing.weights_by_name({"a": 1, "b": 2, None: 1})
    plan = mixing.plan_mix(docs, weight).collect()
    total_size = sum(row["size"] for row in plan)
    for source, share in {"a": 0.25, "b": 0.5, None: 0.25}.items():
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert source_rows[0].target == pytest.approx(share * total_size)
        assert {row.copies for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        sampled_size = sum(row.copies * row["size"] for row in source_rows)
        assert sampled_size == pytest.approx(share * total_size, rel=0.08)
    mixed_df = mixing.mix_sources(docs.repartition(3), weight)
    assert_no_python_udfs(mixed_df)
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts == Counter({row.doc_id: row.copies for row in plan})


def test_mix_sources_handles_edge_cases(spark):
    rows = [
        (1, None, "a"),
        (2, "", "hollow"),
        (3, "x y", "unwanted"),
        (4, make_random_text(1, 100_000), "a"),
    ]
    docs = documents(spark, [*rows, *[(None, "twice", None)] * 2])
    docs = docs.withColumn("copies", F.lit("old"))
    weight = mixing.weights_by_name({"unwanted": -1}, default=1)
    mixed_df = mixing.mix_sources(docs, weight, volume=5, max_rate=2)
    assert mixed_df.columns == docs.columns
    rows = mixed_df.collect()
    assert Counter(row.doc_id for row in rows) == {1: 2, 4: 2, None: 4}
    assert {row.copies for row in rows} == {"old"}
    assert_extra_columns_preserved(rows)
