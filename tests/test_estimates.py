"""Tests that compare sketches, samples and queueing metrics against exact values."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Row

from ringdesk.analytics.agents import sample_calls_for_review
from ringdesk.models import uncertainty
from ringdesk.models.uncertainty import bootstrap_score_intervals
from ringdesk.plans import workload
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    WAIT_TIME_COL,
)
from tests.support import (
    assert_rows_equal,
    at,
    make_call,
    frame,
    add_seconds,
    parametrize_queries,
    run_named_sql,
    run_with_stage_metrics,
    write_tables,
)


@parametrize_queries("approx_wait_quantiles")
def test_wait_quantile_rank_error_is_within_half_a_percent(result, folder):
    calls_pdf = run_named_sql(folder, "centre_calls").query(f"{WAIT_TIME_COL} >= 0")
    groups = {
        key: group
        for key, group in calls_pdf.groupby(
            ["centre_id", calls_pdf[PICKUP_TIME_COL].dt.date]
        )
    }
    groups |= {
        (centre_id, None): group for centre_id, group in calls_pdf.groupby("centre_id")
    }
    estimates = [Row(**record) for record in result.to_pylist()]
    assert len(estimates) == len(groups)
    for row in estimates:
        wait_times = np.sort(groups[row.centre_id, row.pickup_date][WAIT_TIME_COL])
        assert (row.calls, row.grain) == (
            len(wait_times),
            "day" if row.pickup_date else "all",
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(wait_times)))
            max_rank = min(
                len(wait_times), math.ceil((quantile + 0.005) * len(wait_times))
            )
            assert wait_times[min_rank - 1] <= estimate <= wait_times[max_rank - 1]


@parametrize_queries("approx_distinct_rolling")
def test_distinct_counts_are_within_five_percent(result, folder):
    calls_pdf = run_named_sql(folder, "assigned_calls").dropna(subset=PICKUP_TIME_COL)
    pickup_dates = calls_pdf[PICKUP_TIME_COL].dt.date
    estimates = [Row(**record) for record in result.to_pylist()]
    assert {
        row.pickup_date: row.row_count for row in estimates
    } == pickup_dates.value_counts().to_dict()
    for row in estimates:
        for window_days in (1, 7):
            window_pdf = calls_pdf[
                pickup_dates.between(
                    row.pickup_date - timedelta(window_days - 1), row.pickup_date
                )
            ]
            for metric, column in (("calls", "call_id"), ("agents", "agent_id")):
                exact_count = window_pdf[column].nunique()
                assert row[f"{metric}_{window_days}d"] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


@parametrize_queries("call_review_sample")
def test_review_sample_has_up_to_five_distinct_calls_per_agent(result, folder):
    agent_calls_pdf = run_named_sql(folder, "assigned_calls")[
        ["agent_id", "call_id"]
    ].dropna()
    population = agent_calls_pdf.groupby("agent_id").call_id.agg(set)
    sample_pdf = result.to_pandas()
    assert set(sample_pdf.agent_id) == set(population.index)
    for agent_id, agent_sample in sample_pdf.groupby("agent_id"):
        agent_call_ids = population[agent_id]
        assert (
            len(agent_sample)
            == len(set(agent_sample.call_id) & agent_call_ids)
            == min(5, len(agent_call_ids))
        )
        assert set(agent_sample.agent_calls) == {len(agent_call_ids)}
        assert agent_sample.weight.sum() == pytest.approx(len(agent_call_ids))


def test_review_sample_is_uniform_and_deterministic_per_seed(spark):
    schema = {"agent_id": "string", "call_id": "string"}
    rows = [(f"A{agent}", f"c{i}") for agent in range(400) for i in range(20)]
    sample_df = sample_calls_for_review(frame(spark, rows, schema))
    assert all(
        65 < row["count"] < 135
        for row in sample_df.groupBy("call_id").count().collect()
    )
    assert_rows_equal(
        sample_calls_for_review(frame(spark, rows[::-1] + rows[::20] * 9, schema)),
        sample_df,
    )
    assert (
        sample_df.subtract(
            sample_calls_for_review(frame(spark, rows, schema), seed=1)
        ).count()
        > 1000
    )


def compute_reference_staffing(offered_load: float, handle_time: float) -> tuple:
    blocking_prob, num_agents = 1.0, 0
    while True:
        num_agents += 1
        blocking_prob = (
            offered_load * blocking_prob / (num_agents + offered_load * blocking_prob)
        )
        if num_agents > offered_load:
            wait_prob = (
                num_agents
                * blocking_prob
                / (num_agents - offered_load * (1 - blocking_prob))
            )
            service_level = 1 - wait_prob * math.exp(
                (offered_load - num_agents) * 15 / handle_time
            )
            if service_level >= 0.9:
                return num_agents, wait_prob, service_level


def test_erlang_c_staffing_matches_reference_across_load_range(spark, tmp_path):
    hourly_cases = [
        (1, 1),
        (1, 3600),
        (30, 120),
        (100, 180),
        (2000, 137),
        (3000, 7200),
        (2, 10**8),
    ]
    rows = [
        make_call("c", add_seconds(3600 * hour), duration=duration)
        for hour, (call_count, duration) in enumerate(hourly_cases)
        for _ in range(call_count)
    ]
    rows += [
        make_call("no talk", add_seconds(0), duration=0),
        make_call("no centre", add_seconds(0), "S2"),
    ]
    data_dir = write_tables(
        tmp_path, call_log=rows, stations=[("S1", 1, None), ("S2", None, None)]
    )
    staffing_rows = (
        workload.erlang_c_staffing(spark, data_dir).orderBy("hour_start").collect()
    )
    for row, (call_count, duration) in zip(staffing_rows, hourly_cases, strict=True):
        offered_load = call_count * duration / 3600
        expected = (
            call_count,
            offered_load,
            *compute_reference_staffing(offered_load, duration),
        )
        assert tuple(row[2:]) == pytest.approx(expected, rel=1e-9)


def compute_productivity(durations, wait_times):
    return (
        3600 / np.mean(durations, axis=-1) / (1 + np.mean(wait_times, axis=-1) / 3600)
    )


def matches_bootstrap_interval(
    interval, durations: np.ndarray, wait_times: np.ndarray
) -> bool:
    resample_indices = np.random.default_rng(1).integers(
        len(durations), size=(2000, len(durations))
    )
    bounds = np.quantile(
        compute_productivity(durations[resample_indices], wait_times[resample_indices]),
        [0.005, 0.06, 0.94, 0.995],
    )
    low = interval.score_low
    high = interval.score_high
    return bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


@parametrize_queries("agent_score_intervals")
def test_score_intervals_match_reference_bootstrap(result, folder):
    calls_pdf = run_named_sql(folder, "assigned_calls").dropna(
        subset=["agent_id", "call_id"]
    )
    groups = calls_pdf.query(f"{DURATION_COL} > 0 and {WAIT_TIME_COL} >= 0").groupby(
        "agent_id"
    )
    intervals = [Row(**record) for record in result.to_pylist()]
    assert len(intervals) == len(groups)
    matches = []
    for row in intervals:
        durations, wait_times = (
            groups.get_group(row.agent_id)[[DURATION_COL, WAIT_TIME_COL]].to_numpy().T
        )
        assert (row.calls, row.score) == pytest.approx(
            (len(durations), compute_productivity(durations, wait_times))
        )
        assert 0 < row.score_low <= row.score_high
        if row.calls >= 30:
            matches.append(matches_bootstrap_interval(row, durations, wait_times))
    assert sum(matches) >= 0.9 * len(matches)


def test_score_intervals_for_high_volume_and_single_call_agents(spark):
    rng = np.random.default_rng(2)
    durations = rng.integers(100, 300, 6000)
    wait_times = rng.integers(3, 9, 6000)
    rows = [
        ("busy", "c", add_seconds(-int(wait)), at("00:00"), int(duration))
        for duration, wait in zip(durations, wait_times)
    ]
    rows.append(("once", "c", add_seconds(-5), at("00:00"), 77))
    timestamp_fields = dict.fromkeys((RING_TIME_COL, PICKUP_TIME_COL), "timestamp_ntz")
    schema = {
        "agent_id": "string",
        "call_id": "string",
        **timestamp_fields,
        DURATION_COL: "bigint",
    }
    high_volume_row, single_call_row = sorted(
        bootstrap_score_intervals(frame(spark, rows, schema)).collect()
    )
    assert matches_bootstrap_interval(high_volume_row, durations, wait_times)
    assert (
        single_call_row.score_low == single_call_row.score == single_call_row.score_high
    )
    assert sorted(
        bootstrap_score_intervals(frame(spark, rows[::-1], schema)).collect()
    ) == [high_volume_row, single_call_row]


@pytest.mark.parametrize("values_per_part", [5, 1000])
def test_score_intervals_preserve_one_second_resolution(
    spark, monkeypatch, values_per_part
):
    monkeypatch.setattr(uncertainty, "VALUES_PER_PART", values_per_part)
    durations = 602 + np.arange(60) % 6
    wait_times = 15 + np.arange(60) % 7
    rows = [
        ("A", "c", add_seconds(0), add_seconds(int(wait)), int(duration))
        for duration, wait in zip(durations, wait_times)
    ]
    timestamp_fields = dict.fromkeys((RING_TIME_COL, PICKUP_TIME_COL), "timestamp_ntz")
    schema = {
        "agent_id": "string",
        "call_id": "string",
        **timestamp_fields,
        DURATION_COL: "bigint",
    }
    (interval,) = bootstrap_score_intervals(frame(spark, rows, schema)).collect()
    assert interval.score == pytest.approx(compute_productivity(durations, wait_times))
    assert matches_bootstrap_interval(interval, durations, wait_times)


def test_bootstrap_does_not_shuffle_resamples_for_typical_agents(spark):
    rows = [
        (f"A{n % 100}", "c", add_seconds(0), add_seconds(n % 13), 60 + n)
        for n in range(1000)
    ]
    timestamp_fields = dict.fromkeys((RING_TIME_COL, PICKUP_TIME_COL), "timestamp_ntz")
    schema = {
        "agent_id": "string",
        "call_id": "string",
        **timestamp_fields,
        DURATION_COL: "bigint",
    }
    result, stages = run_with_stage_metrics(
        spark, lambda: bootstrap_score_intervals(frame(spark, rows, schema))
    )
    assert result["calls"].to_pylist() == [10] * 100
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 150 * len(rows)
