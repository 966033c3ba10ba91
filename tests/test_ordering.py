"""Check sliced window operations against unsliced, per-key Python reference implementations."""

from __future__ import annotations

import math
from itertools import zip_longest
from random import Random

from pyspark.sql import functions as F

from ringdesk.operators.intervals import with_islands
from ringdesk.operators.levels import interval_deltas, levels_at, daily_level_histograms
from ringdesk.operators.ranking import (
    exact_percentiles,
    with_ranks,
    with_min_max_scaled,
)
from ringdesk.operators.rows import difference, repeat_rows
from ringdesk.operators.running import (
    RunningAggregate,
    distinct_values_with_next,
    with_lead,
    with_running_aggregates,
)
from tests.support import assert_rows_equal, frame, add_seconds

KEYS = ["a", "a", "a", "b", None]
NUMBERS_SCHEMA = {"key": "string", "at": "bigint"}
INTERVALS_SCHEMA = {"key": "string", "on": "timestamp_ntz", "off": "timestamp_ntz"}


def make_random_numbers(count=200):
    rng = Random(2)
    return [(rng.choice(KEYS), rng.randrange(-150, 150)) for _ in range(count)]


def make_random_intervals(count=60):
    """Generate intervals of 30 minutes to 50 hours, with half-hour-aligned starts unique per key."""
    rng = Random(3)
    starts = {(rng.choice("aab"), 1800 * rng.randrange(800)) for _ in range(count)}
    return [
        (key, start, start + 1800 * rng.choice([1, 1, 2, 7, 100]))
        for key, start in sorted(starts)
    ]


def make_intervals_df(spark, intervals):
    return frame(
        spark,
        [
            (key, add_seconds(start), end and add_seconds(end))
            for key, start, end in intervals
        ],
        INTERVALS_SCHEMA,
    )


def find_neighbours(rows):
    pairs = []
    for key in set(KEYS):
        sorted_values = sorted({value for row_key, value in rows if row_key == key})
        pairs += [
            (key, *pair) for pair in zip_longest(sorted_values, sorted_values[1:])
        ]
    return pairs


def test_running_aggregates_carry_across_slices(spark):
    rows = list(set(make_random_numbers()))
    expected = []
    for key, current in rows:
        group_values = [value for row_key, value in rows if row_key == key]
        preceding = [v for v in group_values if v < current]
        following = [v for v in group_values if v > current]
        neighbours = max(preceding, default=None), min(following, default=None)
        expected.append((key, current, sum(preceding) + current, *neighbours))
    result = with_running_aggregates(
        frame(spark, rows, NUMBERS_SCHEMA),
        ["key"],
        "at",
        F.floor(F.col("at") / 16),
        total=RunningAggregate(F.sum, "at"),
        previous=RunningAggregate(F.max, "at", exclusive=True),
        following=RunningAggregate(F.min, "at", exclusive=True, reverse=True),
    )
    assert_rows_equal(result, expected)


def test_lead_crosses_slice_boundaries(spark):
    rows = make_random_numbers()
    slice_id = F.floor(F.col("at") / 8)
    result = with_lead(
        frame(spark, set(rows), NUMBERS_SCHEMA), ["key"], "at", slice_id, following="at"
    )
    assert_rows_equal(result, find_neighbours(rows))


def test_distinct_values_with_next_deduplicates_and_skips_nulls(spark):
    rows = make_random_numbers()
    df = frame(
        spark, [*rows, *rows[:1] * 100, ("a", None), ("c", None)], NUMBERS_SCHEMA
    )
    assert_rows_equal(
        distinct_values_with_next(df, ["key"], "at", "following", slice_bits=3),
        find_neighbours(rows),
    )


def test_levels_count_active_intervals_at_each_timestamp(spark):
    intervals = [*make_random_intervals(), ("a", 90_000, None)]
    probes = [(key, 1800 * step) for key in "abc" for step in range(-3, 1000, 7)]
    points_df = frame(
        spark,
        [(k, add_seconds(t)) for k, t in probes],
        {**NUMBERS_SCHEMA, "at": "timestamp_ntz"},
    )
    deltas_df = interval_deltas(
        make_intervals_df(spark, intervals), ["key"], "on", "off"
    )
    expected = [
        (
            key,
            add_seconds(t),
            sum(
                k == key and start <= t < (end or math.inf)
                for k, start, end in intervals
            ),
        )
        for key, t in probes
    ]
    assert_rows_equal(levels_at(points_df, deltas_df, ["key"], "at", "level"), expected)


def test_interval_durations_are_split_across_days(spark):
    intervals = make_random_intervals()
    seconds_per_day = 86_400
    deltas_df = interval_deltas(make_intervals_df(spark, intervals), [], "on", "off")
    day_starts = sorted(
        {
            offset // seconds_per_day * seconds_per_day
            for _, *bounds in intervals
            for offset in bounds
        }
    )
    expected = [
        sum(
            max(0, min(end, day_start + seconds_per_day) - max(start, day_start))
            for _, start, end in intervals
        )
        for day_start in day_starts
    ]
    daily_df = daily_level_histograms(
        deltas_df, [], seconds_per_day, seconds="step"
    ).orderBy("slot")
    assert [row.seconds for row in daily_df.collect()] == expected


def test_islands_merge_across_slices_and_nested_intervals(spark):
    intervals = make_random_intervals()
    expected = []
    max_ends = {}
    island_starts = {}
    for key, start, end in intervals:
        if start - max_ends.get(key, -math.inf) > 3600:
            island_starts[key] = start
        max_ends[key] = max(max_ends.get(key, end), end)
        expected.append((key, add_seconds(start), add_seconds(island_starts[key])))
    islands_df = with_islands(
        make_intervals_df(spark, intervals), "key", "on", "off", max_gap=3600
    )
    assert_rows_equal(islands_df.select("key", "on", "island_start"), expected)


def test_ranks_handle_ties_sort_nulls_last_and_ignore_rounding_error(spark):
    scores = [
        None,
        -1e30,
        -2.5,
        -1e-7,
        0.0,
        0.3,
        0.1 + 0.2,
        0.3 + 1e-11,
        0.3000011,
        7.0,
        1e30,
    ]
    rng = Random(4)
    rows = [(row_id, rng.choice("ab"), rng.choice(scores)) for row_id in range(120)]

    def sort_key(score):
        return -math.inf if score is None else round(score, 12)

    expected = [
        (
            row_id,
            key,
            score,
            1 + sum(k == key and sort_key(s) > sort_key(score) for _, k, s in rows),
        )
        for row_id, key, score in rows
    ]
    scores_df = frame(spark, rows, {"id": "int", "key": "string", "score": "double"})
    assert_rows_equal(with_ranks(scores_df, ["key"], rank="score"), expected)


def test_min_max_scaling_returns_null_for_zero_range_group(spark):
    expected = [
        ("a", 2, 0.0),
        ("a", 3, 0.25),
        ("a", 6, 1.0),
        ("a", None, None),
        ("b", 4, None),
    ]
    df = frame(spark, [row[:2] for row in expected], NUMBERS_SCHEMA)
    assert_rows_equal(with_min_max_scaled(df, "at", "scaled", ["key"]), expected)


def test_exact_percentiles_use_nearest_rank(spark):
    rows = [(key, value * 1000) for key, value in make_random_numbers()]
    expected = []
    for key in set(KEYS):
        sorted_values = sorted(value for row_key, value in rows if row_key == key)
        expected.append(
            (
                key,
                len(sorted_values),
                *(
                    sorted_values[-(-len(sorted_values) * p // 100) - 1]
                    for p in (1, 50, 99)
                ),
            )
        )
    result = exact_percentiles(
        frame(spark, rows, NUMBERS_SCHEMA), ["key"], "at", low=1, mid=50, high=99
    )
    assert_rows_equal(result, expected)


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    df = frame(spark, [("a", 0), ("b", 1), ("c", 4), (None, 9)], NUMBERS_SCHEMA)
    assert_rows_equal(
        repeat_rows(df, "at", chunk=4), [("b",)] + [("c",)] * 4 + [(None,)] * 9
    )


def test_difference_uses_null_safe_equality(spark):
    old_df = frame(spark, [(None, None), ("a", 1), ("b", 2)], NUMBERS_SCHEMA)
    new_df = frame(spark, [(None, None), ("a", 1), ("b", 3)], NUMBERS_SCHEMA)
    assert_rows_equal(difference(old_df, new_df), [("b", 2, False), ("b", 3, True)])
