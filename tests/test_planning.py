"""Test report restatement, rota planning and unanswered call attribution against brute force."""

from __future__ import annotations

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from ringdesk.jobs.processed_table import PROCESSED
from ringdesk.models.rota import build_weekly_rota
from ringdesk.plans import incremental, places, sql
from ringdesk.sources.schemas import PICKUP_EPOCH_COL
from tests.support import (
    make_action,
    assert_rows_equal,
    at,
    make_call,
    frame,
    add_seconds,
    parametrize_queries,
    read_table,
    to_sorted_rows,
    run_sql,
    run_named_sql,
    to_pandas,
    write_tables,
)


def compute_sql_metrics(folder: str) -> dict[tuple, float | None]:
    metrics = {}
    for row in run_sql(folder, sql.load_statement("busy_periods")).to_pylist():
        for measure in ("call_count", "erlangs"):
            metrics[row["grain"], row["period_start"], None, measure] = row[measure]
    score_columns = (
        "productivity_index_norm",
        "absolute_productivity",
        "composite_score",
    )
    for row in run_sql(folder, sql.load_statement("agent_performance")).to_pylist():
        for measure in ("total_calls", *score_columns):
            metrics["agent", None, row["agent_id"], measure] = row[measure]
    return metrics


@parametrize_queries("report_restatement_job", on=["mixed_data"])
def test_restated_metrics_match_corrected_logs(result, folder, tmp_path):
    current_calls = to_sorted_rows(run_sql(folder, sql.load_statement("current_calls")))
    updated_calls = {row[0]: row[:-1] for row in current_calls if row[-1] is not None}
    late_activity = [row[2:] for row in read_table(folder, "late_activity")]
    unchanged_calls = [
        row for row in read_table(folder, "call_log") if row[0] not in updated_calls
    ]
    corrected_folder = write_tables(
        tmp_path,
        call_log=[*updated_calls.values(), *unchanged_calls],
        agent_activity=read_table(folder, "agent_activity") + late_activity,
    )
    old = compute_sql_metrics(folder)
    new = compute_sql_metrics(corrected_folder)

    def get_change_type(key: tuple) -> str:
        if key not in old or key not in new:
            return "inserted" if key in new else "deleted"
        values = old[key], new[key]
        is_equal = (
            values[0] is values[1]
            if None in values
            else abs(values[0] - values[1]) <= 1e-9
        )
        return "unchanged" if is_equal else "updated"

    assert_rows_equal(
        result,
        [(*key, old.get(key), new.get(key), get_change_type(key)) for key in old | new],
    )


def test_restatement_deletes_empty_date_and_is_idempotent(store, tmp_path):
    folder = write_tables(
        tmp_path / "data",
        call_log=[make_call("c", at("10:00"))],
        agent_activity=[make_action("A", at("08:00"), "login")],
        call_updates=[(1, add_seconds(0), *make_call("c", at("2025-09-02 10:00")))],
    )
    first_result = to_sorted_rows(
        incremental.report_restatement_job(store.spark, folder, store.folder)
    )
    daily_changes = {(row[1].day, row[-1]) for row in first_result if row[0] == "day"}
    assert daily_changes == {(1, "deleted"), (2, "inserted")}
    files = store.reopen().read(PROCESSED).inputFiles()
    assert_rows_equal(
        incremental.report_restatement_job(store.spark, folder, store.folder),
        first_result,
    )
    assert store.reopen().read(PROCESSED).inputFiles() == files


def find_min_shift_count(required: list[int], shift_hours: int) -> int:
    """Return the minimum shift count by enumerating wraparound shifts and filling gaps greedily."""
    totals = []
    for wraparound_starts in product(range(max(required) + 1), repeat=shift_hours - 1):
        starts = [0] * (169 - shift_hours) + list(wraparound_starts)
        for hour, demand in enumerate(required):
            shortfall = demand - sum(starts[hour - lag] for lag in range(shift_hours))
            starts[min(hour, 168 - shift_hours)] += max(shortfall, 0)
        totals.append(sum(starts))
    return min(totals)


@pytest.mark.parametrize("hours", [1, 5, 6])
def test_rota_covers_peak_demand_with_minimum_shifts(spark, hours):
    rng = Random(hours)
    demand_profiles = [
        rng.choices([0] * zero_weight + [1, 2, 3], k=168)
        for zero_weight in (0, 2, 9, 30)
    ]
    demand_profiles += [[1] * 168, [2] + [0] * 166 + [2]]
    rows = [
        (centre, add_seconds(3600 * (hour + 168 * week)), demand - week)
        for centre, profile in enumerate(demand_profiles)
        for hour, demand in enumerate(profile)
        for week in range(demand)
    ]
    schema = {
        "centre_id": "bigint",
        "hour_start": "timestamp_ntz",
        "required_agents": "bigint",
    }
    rotas = to_pandas(build_weekly_rota(frame(spark, rows, schema), hours))
    for centre, required in enumerate(demand_profiles):
        rota = rotas[rotas.centre_id == centre].sort_values(
            ["iso_weekday", "clock_hour"]
        )
        starts = rota.shifts_starting.to_numpy()
        assert list(rota.required_agents) == required and starts.min() >= 0
        assert (
            rota.planned_agents == sum(np.roll(starts, lag) for lag in range(hours))
        ).all()
        assert (rota.planned_agents >= required).all()
        assert {*rota.weekly_shifts, starts.sum()} == {
            find_min_shift_count(required, hours)
        }


def assert_nearest_centres(attributed_calls, folder: str) -> None:
    location_filter = "abs(latitude) <= 90 and abs(longitude) <= 180 and (latitude != 0 or longitude != 0)"
    centres_by_location = defaultdict(set)
    for row in (
        run_named_sql(folder, "centre_calls").query(location_filter).itertuples()
    ):
        centres_by_location[row.latitude, row.longitude].add(row.centre_id)
    served_locations = np.array(
        [
            (*location, *ids)
            for location, ids in centres_by_location.items()
            if len(ids) == 1
        ]
    )
    unanswered_calls = run_sql(
        folder, f"FROM call_log WHERE {PICKUP_EPOCH_COL} IS NULL AND {location_filter}"
    )
    assert len(attributed_calls) == unanswered_calls.num_rows
    latitudes, longitudes = np.radians(served_locations[:, :2]).T
    for row in attributed_calls.itertuples():
        latitude, longitude = np.radians([row.latitude, row.longitude])
        lon_term = (
            np.cos(latitude)
            * np.cos(latitudes)
            * np.sin((longitudes - longitude) / 2) ** 2
        )
        distances = 12_742_000 * np.arcsin(
            np.sqrt(np.sin((latitudes - latitude) / 2) ** 2 + lon_term)
        )
        assert row.distance_metres == pytest.approx(distances.min(), abs=1e-6)
        assert (
            row.centre_id
            == served_locations[distances <= distances.min() + 0.01, 2].min()
        )


@parametrize_queries("unanswered_call_centres", on=["mixed_data"])
def test_unanswered_calls_are_attributed_by_nearest_served_location(result, folder):
    assert_nearest_centres(result.to_pandas(), folder)


def test_attribution_handles_near_ties_shared_locations_and_distant_callers(
    spark, tmp_path
):
    answered_locations = {
        "S1": [(10 + 5e-8, 20.0), (50.0, 50.0)],
        "S2": [(10.0, 20.0), (50.0, 50.0), (-20.0, 179.999)],
    }
    rows = [
        make_call("c", add_seconds(0), station, place=location)
        for station in answered_locations
        for location in answered_locations[station]
    ]
    unanswered_locations = [
        (10.0, 20.0),
        (9.0, 20.0),
        (50.0, 50.0),
        (-20.0, -179.999),
        (-90.0, 3.0),
    ] * 2
    rows += [
        (None, None, None, None, *location, None) for location in unanswered_locations
    ]
    folder = write_tables(
        tmp_path, call_log=rows, stations=[("S1", 1, None), ("S2", 2, None)]
    )
    assert_nearest_centres(
        to_pandas(places.unanswered_call_centres(spark, folder)), folder
    )
    unmatched_df = places.unanswered_call_centres(
        spark, write_tables(tmp_path / "none", call_log=rows)
    )
    assert_rows_equal(
        unmatched_df.select("centre_id", "distance_metres"),
        [(None, None)] * len(unanswered_locations),
    )
