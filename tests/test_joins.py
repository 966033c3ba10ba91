from __future__ import annotations

import time
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ringdesk.operators.intervals import join_covering, split_into_blocks
from ringdesk.operators.joins import BROADCAST_SETTING, lookup, sparse_lookup
from ringdesk.sources.scratch import (
    materialize,
    materialize_table,
    get_materialised_bytes,
)
from tests.support import assert_rows_equal, frame, add_seconds, to_sorted_rows

SKEWED_ROWS = (
    [("hot", 1)] * 200
    + [("warm", n) for n in range(30)]
    + [("lone", 1), (None, 1), ("no", 1)]
)
LOOKUP_ROWS = [
    ("hot", 0),
    ("hot", 0),
    ("hot", 5),
    ("warm", 20),
    ("lone", 0),
    (None, 0),
    ("unused", 0),
]
POINTS_SCHEMA = {"key": "string", "time": "timestamp_ntz"}
INTERVALS_SCHEMA = {"key": "string", "on": "timestamp_ntz", "off": "timestamp_ntz"}


def compute_reference_join(how):
    joined = []
    for key, value in SKEWED_ROWS:
        matches = [
            low
            for lookup_key, low in LOOKUP_ROWS
            if key is not None and lookup_key == key and low < value
        ]
        if how in ("inner", "left"):
            joined += [(key, value, low) for low in matches or [None] * (how == "left")]
        elif bool(matches) == (how == "left_semi"):
            joined.append((key, value))
    return joined


def run_lookup(spark, how):
    skewed_df = frame(
        spark, SKEWED_ROWS, {"key": "string", "value": "int"}
    ).repartition(16)
    lookup_df = frame(spark, LOOKUP_ROWS, {"key": "string", "low": "int"})
    return lookup(
        skewed_df, lookup_df, ["key"], how, where=F.col("low") < F.col("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_reference_join(spark, request, how):
    assert_rows_equal(run_lookup(spark, how), compute_reference_join(how))
    request.getfixturevalue("salted")
    assert_rows_equal(run_lookup(spark, how), compute_reference_join(how))


def test_salting_spreads_identical_hot_key_rows_across_partitions(spark, salted):
    skewed_df = spark.range(0, 6400, 1, 64).select(F.least("id", F.lit(0)).alias("id"))
    partition_ids_df = lookup(skewed_df, spark.range(5), ["id"], "inner").select(
        F.spark_partition_id()
    )
    partition_sizes = Counter(partition_ids_df.collect())
    assert (
        partition_sizes.total() == 6400
        and max(partition_sizes.values()) <= partition_sizes.total() / 2
    )


def test_bloom_filter_drops_unmatched_rows_before_shuffle(spark, salted, monkeypatch):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 200_000, 1000)
    assert_rows_equal(
        sparse_lookup(df, lookup_df, ["id"]), spark.range(0, 100_000, 1000)
    )
    monkeypatch.setattr(
        "ringdesk.operators.joins.lookup", lambda filtered_df, *_: filtered_df
    )
    assert 100 <= sparse_lookup(df, lookup_df, ["id"]).count() < 110


def test_table_above_threshold_is_not_broadcast(spark, capsys):
    spark.conf.set(BROADCAST_SETTING, "100")
    try:
        run_lookup(spark, "left").explain()
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    assert "SortMergeJoin" in capsys.readouterr().out


@pytest.mark.parametrize("keep", [materialize, materialize_table])
def test_sizes_are_measured_before_compression(spark, keep):
    text = F.repeat(F.lit("é"), 500)
    df = spark.range(100).select(
        text.alias("a"), F.struct(text.alias("inner")).alias("b")
    )
    assert 200_000 <= get_materialised_bytes(keep(df)) <= 210_000
    assert get_materialised_bytes(keep(df.filter("a = ''"))) == 0


def test_size_is_computed_when_observation_times_out(spark, monkeypatch):
    observed_bytes = get_materialised_bytes(materialize(spark.range(100)))
    monkeypatch.setattr(Observation, "get", property(lambda _: time.sleep(60)))
    assert get_materialised_bytes(materialize(spark.range(100))) == observed_bytes


def assert_interval_join(spark, points, intervals, how):
    expected = []
    for key, ts in points:
        matches = [
            (start, end)
            for interval_key, start, end in intervals
            if key
            and ts
            and interval_key == key
            and start <= ts
            and (end is None or ts < end)
        ]
        expected += [
            (key, ts, *bounds) for bounds in matches or [(None, None)] * (how == "left")
        ]
    dfs = frame(spark, points, POINTS_SCHEMA), frame(spark, intervals, INTERVALS_SCHEMA)
    assert_rows_equal(join_covering(*dfs, "key", "time", "on", "off", how), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_points_to_covering_intervals(spark, how):
    rng = Random(1)
    keys = ["a", "a", "b", None]
    offsets = [
        hours * 3600 + delta
        for hours in (-500_000, 0, 6, 24, 170, 9000)
        for delta in (-1, 0, 1)
    ]
    points = [(rng.choice(keys), add_seconds(rng.choice(offsets))) for _ in range(150)]
    bounds = [sorted(rng.sample(offsets, 2)) for _ in range(40)]
    intervals = [
        (
            rng.choice(keys),
            add_seconds(start),
            rng.choice([add_seconds(end)] * 5 + [None]),
        )
        for start, end in bounds
    ]
    assert_interval_join(
        spark, [*points, ("a", None), ("unknown", add_seconds(0))], intervals, how
    )


def test_interval_join_handles_dense_short_intervals(spark):
    rng = Random(2)
    starts = [rng.randrange(-4000, 4000) for _ in range(1200)]
    short_intervals = [
        ("hot", add_seconds(start), add_seconds(start + rng.randint(1, 20)))
        for start in starts
    ]
    long_intervals = [
        ("hot", add_seconds(-50), None),
        ("hot", add_seconds(-9000), add_seconds(7)),
        ("cool", add_seconds(0), None),
    ]
    points = [
        (key, add_seconds(offset))
        for key in ("hot", "cool")
        for offset in range(-600, 600)
    ]
    assert_interval_join(
        spark, [*points, ("hot", None)], short_intervals + long_intervals, "left"
    )


def test_blocks_cover_each_interval_exactly_and_few_overlap(spark):
    rng = Random(3)
    intervals = {
        ("hot", add_seconds(n), add_seconds(n + rng.randint(1, 9000)))
        for n in range(1000)
    }
    intervals |= {
        ("hot", add_seconds(-(10**n)), add_seconds(10**n)) for n in range(5, 11)
    }
    blocks = to_sorted_rows(
        split_into_blocks(frame(spark, intervals, INTERVALS_SCHEMA), "key", "on", "off")
    )
    assert {row[:3] for row in blocks} == intervals
    for (_, interval_start, interval_end), interval_blocks in groupby(
        blocks, key=lambda row: row[:3]
    ):
        starts, ends = zip(*(row[3:] for row in interval_blocks))
        assert (*starts, interval_end) == (interval_start, *ends)
    distinct_blocks = {row[3:] for row in blocks}
    assert sum(start <= add_seconds(1000) < end for start, end in distinct_blocks) <= 20
