"""Test spatial and temporal searches against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from ringdesk.operators import joins, proximity
from ringdesk.operators.components import connected_components
from ringdesk.plans import places, sql
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_call,
    frame,
    add_seconds,
    parametrize_queries,
    read_table,
    to_sorted_rows,
    count_shuffled_rows,
    run_named_sql,
    run_with_stage_metrics,
    write_tables,
)

# Synthetic towns: a typical location, one on the antimeridian and one at the pole.
TOWN_COORDINATES = [(15.0, -106.0), (-20.0, 180.0), (89.996, 0.0)]


def make_scattered_calls(
    count: int, spread_degrees: float, span_seconds: int
) -> list[tuple]:
    rng, rows = Random(5), []
    for i in range(count):
        latitude, longitude = (
            c + rng.uniform(-spread_degrees, spread_degrees)
            for c in rng.choice(TOWN_COORDINATES)
        )
        location = (latitude, (longitude + 180) % 360 - 180)
        row = make_call(
            f"c{i}", add_seconds(rng.randrange(span_seconds)), place=location
        )
        rows.append(row if i % 3 else (*row[:2], None, *row[3:]))
    return rows


def haversine_metres(point_a, point_b) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point_a, *point_b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_incidents_brute_force(folder: str) -> list[tuple]:
    calls = run_named_sql(folder, "timed_calls").dropna(
        subset=["call_id", "ring_timestamp"]
    )
    unique_calls = (
        calls[calls.located]
        .sort_values(["ring_timestamp", "latitude", "longitude"])
        .drop_duplicates("call_id")
    )
    ring_times = {
        row.call_id: row.ring_timestamp.to_pydatetime()
        for row in unique_calls.itertuples()
    }
    locations = {
        row.call_id: (row.latitude, row.longitude) for row in unique_calls.itertuples()
    }
    edges = (
        (a, b)
        for a, b in combinations(ring_times, 2)
        if abs((ring_times[a] - ring_times[b]).total_seconds()) <= 300
        and haversine_metres(locations[a], locations[b]) <= 200
    )
    return [
        (call_id, min(component), len(component), min(map(ring_times.get, component)))
        for component in find_connected_components(ring_times, edges)
        for call_id in component
    ]


@parametrize_queries("incident_clusters", on=["mixed_data"])
def test_incident_clusters_match_brute_force_on_mixed_data(result, folder):
    assert_rows_equal(result, find_incidents_brute_force(folder))


@pytest.mark.parametrize("seconds", [1500, 12_000])
def test_incident_clusters_match_brute_force_in_dense_areas(spark, tmp_path, seconds):
    folder = write_tables(tmp_path, call_log=make_scattered_calls(700, 0.004, seconds))
    assert_rows_equal(
        places.incident_clusters(spark, folder), find_incidents_brute_force(folder)
    )


def test_isolated_calls_have_bounded_shuffle_volume(spark, tmp_path):
    rows = make_scattered_calls(900, 0.003, 900_000)
    folder = write_tables(tmp_path, call_log=rows)
    result, stages = run_with_stage_metrics(
        spark, lambda: places.incident_clusters(spark, folder)
    )
    assert_rows_equal(result, find_incidents_brute_force(folder))
    assert count_shuffled_rows(stages) < 5.5 * len(rows)


@pytest.mark.parametrize("closest, incidents", [(201, 2), (199.9, 1)])
def test_bisection_resolves_dense_clusters_near_distance_threshold(
    spark, tmp_path, monkeypatch, closest, incidents
):
    monkeypatch.setattr(proximity, "DIRECT_PAIRS", 50)

    def to_coordinates(x: float, y: float) -> tuple[float, float]:
        degrees_per_metre = 180 / math.pi / 6_371_000 / math.sqrt(2)
        return (x + y) * degrees_per_metre, 30 + (x - y) * degrees_per_metre

    points = [to_coordinates(x, step / 2) for x in (0, 201) for step in range(150)]
    points.append(to_coordinates(closest, 40))
    rows = [
        make_call(f"c{i}", add_seconds(0), place=point)
        for i, point in enumerate(points)
    ]
    clusters_df = places.incident_clusters(spark, write_tables(tmp_path, call_log=rows))
    assert clusters_df.select("incident_id").distinct().count() == incidents


def test_incident_clustering_is_transitive_with_inclusive_time_threshold(
    spark, tmp_path
):
    chain = [make_call(f"c{i:03}", add_seconds(300 * i), wait=0) for i in range(200)]
    folder = write_tables(
        tmp_path, call_log=[*chain, make_call("x", add_seconds(300 * 200 + 1), wait=0)]
    )
    sizes = Counter(
        row[1] for row in to_sorted_rows(places.incident_clusters(spark, folder))
    )
    assert sizes == {"c000": 200, "x": 1}


@pytest.mark.parametrize("seconds", [4, 5000])
def test_retries_match_sql_in_dense_areas(spark, tmp_path, seconds):
    folder = write_tables(tmp_path, call_log=make_scattered_calls(1500, 0.003, seconds))
    statement = sql.load_statement("unanswered_call_retries")
    assert_matches_sql(places.unanswered_call_retries(spark, folder), folder, statement)


def test_retries_shuffle_answered_calls_once(spark, salted, tmp_path):
    spark.conf.unset(joins.ROWS_PER_SALT_SETTING)
    calls = make_scattered_calls(3000, 0.003, 50_000)
    rows = [row for i, row in enumerate(calls) if i % 3 or i % 60 == 0]
    folder = write_tables(tmp_path, call_log=rows)
    result, stages = run_with_stage_metrics(
        spark, lambda: places.unanswered_call_retries(spark, folder)
    )
    assert_matches_sql(result, folder, sql.load_statement("unanswered_call_retries"))
    assert count_shuffled_rows(stages) < 1.5 * len(rows)


def test_connected_components_handles_chains_stars_and_loops_in_small_chunks(spark):
    rng = Random(6)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, 101 + n) for n in range(60)]
        + [(200, 200)]
    )
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(50)]
    rng.shuffle(edges)
    labels = to_sorted_rows(
        connected_components(frame(spark, edges, {"a": "int", "b": "int"}), chunk=16)
    )
    actual = {
        frozenset(n for n, node_label in labels if node_label == label)
        for _, label in labels
    }
    assert actual == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_frequent_locations_stay_within_error_bound_on_sketch_overflow(spark, tmp_path):
    counts = {
        (0.0, 0.0): 30_000,
        (999.0, 999.0): 500,
        (1 / 3, 1e-9): 100,
        (2.0, 2.0): 79,
    }
    valid_locations = [
        location for location, count in counts.items() for _ in range(count)
    ]
    valid_locations += [
        (10 + n * 1e-6, 5.0) for n in range(100_000 - len(valid_locations))
    ]
    Random(7).shuffle(valid_locations)
    invalid_locations = [(None, 1.0), (math.nan, 1.0), (1.0, math.inf)] * 200
    rows = [
        make_call("c", add_seconds(0), place=location)
        for location in valid_locations + invalid_locations
    ]
    actual = to_sorted_rows(
        places.approx_frequent_locations(spark, write_tables(tmp_path, call_log=rows))
    )
    assert {row[:2] for row in actual} == set(counts) - {(2.0, 2.0)}
    for *location, estimate, total in actual:
        assert total == 100_000 and abs(estimate - counts[tuple(location)]) <= 20


@parametrize_queries("approx_frequent_locations")
def test_frequent_locations_respect_thresholds_on_sample_data(result, folder):
    coordinates = (row[4:6] for row in read_table(folder, "call_log"))
    counts = Counter(
        p for p in coordinates if None not in p and all(map(math.isfinite, p))
    )
    actual = {row[:2] for row in to_sorted_rows(result)}
    total = counts.total()
    assert actual >= {
        location for location, count in counts.items() if count >= total / 1000
    }
    assert all(counts[location] >= 0.0008 * total for location in actual)
