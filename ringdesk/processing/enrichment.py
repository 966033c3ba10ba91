"""Enrich calls with their agent and the number of staff on shift at pickup time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import WEEK, min_timestamp, time_bucket, to_seconds
from ringdesk.functions.columns import alias_columns, zero_if_null
from ringdesk.operators.intervals import SLOT_SECONDS, join_covering, profile_points
from ringdesk.operators.joins import lookup
from ringdesk.operators.levels import (
    threshold_crossing,
    interval_deltas,
    levels_at,
    levels_by_second,
    sweep_deltas,
)
from ringdesk.operators.rows import union_by_name
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.processing.sessions import AGENT_STATION_KEY
from ringdesk.processing.stations import get_known_stations
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    AGENT_COUNT_COL,
    PICKUP_TIME_COL,
    PROCESSED_CALLS,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize

# Each time slot is split into sub-slots (parts). A profile stores a bitmask of those with pickups.
PARTS_PER_SLOT = 60
PART_SECONDS = SLOT_SECONDS // PARTS_PER_SLOT


def with_agent(rows: DataFrame) -> DataFrame:
    """Filter sessions or calls to those with a non-null `agent_id`."""
    return rows.filter(F.col("agent_id").isNotNull())


def match_sessions(
    calls: DataFrame, sessions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each call to the sessions active at its station at pickup time.

    Overlapping sessions produce one row each. An unmatched call keeps one row with null session
    columns, unless `how` is "inner".
    """
    station_sessions = _rename_station_key(sessions)
    return join_covering(
        calls,
        station_sessions,
        STATION_COL,
        PICKUP_TIME_COL,
        "login_time",
        "logout_time",
        how,
    )


def attribute_calls_to_agents(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the processed rows that have an agent, without the staffing count.

    This is the input for agent reports. A matching session implies that the station is known, so
    one join is enough.
    """
    return match_sessions(calls, with_agent(sessions), "inner").drop(
        "login_time", "logout_time"
    )


def session_count_deltas(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return deltas whose running sum is the number of active sessions with an agent."""
    return interval_deltas(with_agent(sessions), keys, "login_time", "logout_time")


def agent_count_deltas(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return deltas whose running sum is the number of distinct agents logged in at any station."""
    agent_keys = [*keys, "agent_id"]
    return (
        sweep_deltas(
            session_count_deltas(sessions, agent_keys), agent_keys, slice_seconds=WEEK
        )
        .select(*agent_keys, "time", threshold_crossing(1).alias("step"))
        .filter(F.col("step") != 0)
    )


def staff_at_pickups(
    calls: DataFrame,
    deltas: DataFrame,
    name: str = AGENT_COUNT_COL,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the running sum of `deltas` at each distinct pickup time, as the last column `name`.

    Without `keys`, the result has at most one row per second, regardless of call volume.
    """
    return materialize(levels_at(calls, deltas, keys, PICKUP_TIME_COL, name))


def with_staffing(
    rows: DataFrame, staff_counts: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    """Add the count from `staff_at_pickups`, or 0 if the pickup time is null."""
    *join_keys, count_col = staff_counts.columns
    return lookup(rows, staff_counts, join_keys, profile=profile).withColumn(
        count_col, zero_if_null(count_col)
    )


def profile_calls(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the call statistics needed to plan the joins, in a single pass.

    The result has one row per station and time slot. It identifies the stations present, the slots
    where open sessions matter, the hot keys and the minutes that need a staffing count.
    """
    part_index = F.pmod(
        time_bucket(PICKUP_TIME_COL, PART_SECONDS), F.lit(PARTS_PER_SLOT)
    ).cast("int")
    parts_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), part_index)
    )
    return profile_points(
        _fill_missing_pickup(calls),
        STATION_COL,
        "_at",
        parts_bitmask.alias("_parts"),
        *extra_aggs,
    )


def staff_by_second(profile: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute the per-second running sum of `deltas` for sub-slots with pickups in `profile`.

    The result is at most 350 kB per day, regardless of the number of calls and sessions.
    """
    active_parts = (
        profile.groupBy("_slot")
        .agg(F.bit_or("_parts").alias("_parts"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(PARTS_PER_SLOT - 1))))
        .filter(F.getbit("_parts", "bit") == 1)
        .select((F.col("_slot") * PARTS_PER_SLOT + F.col("bit")).alias("slot"))
    )
    staff_counts = levels_by_second(deltas, active_parts, PART_SECONDS).toDF(
        "_part", "_levels"
    )
    return materialize(
        staff_counts.withColumn("_slot", F.floor(F.col("_part") / PARTS_PER_SLOT))
    )


def with_staff_on_shift(
    rows: DataFrame, staff_counts: DataFrame, profile: DataFrame
) -> DataFrame:
    """Add the count from `staff_by_second`, or 0 if the pickup time is null."""
    join_keys = {
        "_slot": time_bucket(PICKUP_TIME_COL, SLOT_SECONDS),
        "_part": time_bucket(PICKUP_TIME_COL, PART_SECONDS),
    }
    # Use the profile's sentinel slot for null pickup times, so they are salted if it is a hot key.
    join_keys["_slot"] = F.coalesce(
        join_keys["_slot"], time_bucket(min_timestamp(), SLOT_SECONDS)
    )
    count_at_pickup = F.get(
        "_levels", F.pmod(to_seconds(PICKUP_TIME_COL), F.lit(PART_SECONDS)).cast("int")
    )
    joined = lookup(
        rows.withColumns(join_keys), staff_counts, list(join_keys), profile=profile
    )
    return joined.select(
        *rows.columns,
        zero_if_null(count_at_pickup).cast("bigint").alias(AGENT_COUNT_COL),
    )


def assign_calls(
    calls: DataFrame,
    sessions: DataFrame,
    known: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the processed rows without the staffing count, for reports that do not need it.

    Combines `drop_unknown_stations` and `match_sessions` in one join to save a shuffle of the
    calls: each unknown station gets an unbounded sentinel session, whose matches are then dropped.
    """
    profile = profile_calls(calls) if profile is None else profile
    unknown_stations = get_known_stations(profile).join(known, STATION_COL, "left_anti")
    station_sessions = union_by_name(
        _rename_station_key(sessions),
        unknown_stations.withColumn("login_time", min_timestamp()),
    )
    interval_columns = "login_time", "logout_time"
    filled_calls = (
        _fill_missing_pickup(calls)
        .withColumn(PICKUP_TIME_COL, F.col("_at"))
        .drop("_at")
    )
    matched = join_covering(
        filled_calls,
        station_sessions,
        STATION_COL,
        PICKUP_TIME_COL,
        *interval_columns,
        "left",
        profile,
    )
    known_station_calls = matched.filter(
        ~F.col("login_time").eqNullSafe(min_timestamp())
    )
    return known_station_calls.withColumn(
        PICKUP_TIME_COL,
        F.when(F.col(PICKUP_TIME_COL) != min_timestamp(), F.col(PICKUP_TIME_COL)),
    )


def enrich_calls(
    calls: DataFrame,
    sessions: DataFrame,
    known: DataFrame,
    *,
    distinct_agents: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Build the processed call table: cleaned calls at known stations, with agent and staffing.

    `total_number_of_agents` counts active sessions across all stations at pickup time, so an agent
    at three stations counts three times, or once with `distinct_agents`. `sessions` is scanned
    several times and should be stored or materialised. `calls` is scanned twice, or once if
    `profile` is provided.
    """
    profile = profile_calls(calls) if profile is None else profile
    deltas = (
        agent_count_deltas(sessions)
        if distinct_agents
        else session_count_deltas(sessions)
    )
    assigned_calls, staff_counts = run_concurrently(
        calls.sparkSession,
        lambda: assign_calls(calls, sessions, known, profile),
        lambda: staff_by_second(profile, deltas),
    )
    return with_staff_on_shift(assigned_calls, staff_counts, profile).select(
        *PROCESSED_CALLS
    )


def enrich_calls_incrementally(
    kept: DataFrame,
    calls: DataFrame,
    candidate_sessions: DataFrame,
    sessions: DataFrame,
    known: DataFrame,
) -> DataFrame:
    """Enrich calls like `enrich_calls`, reusing the already correct agent assignments in `kept`.

    Only `calls` are joined to `candidate_sessions`, which must include every session that covers
    one of them. The staffing count is recomputed for every row from all `sessions`.
    """
    profile, kept_profile = run_concurrently(
        calls.sparkSession,
        lambda: profile_calls(calls),
        lambda: profile_calls(kept.withColumn(STATION_COL, F.lit(None).cast("string"))),
    )
    combined_profile = union_by_name(profile, kept_profile)
    assigned_calls, staff_counts = run_concurrently(
        calls.sparkSession,
        lambda: assign_calls(calls, candidate_sessions, known, profile),
        lambda: staff_by_second(combined_profile, session_count_deltas(sessions)),
    )
    combined_calls = union_by_name(kept.drop(AGENT_COUNT_COL), assigned_calls)
    return with_staff_on_shift(combined_calls, staff_counts, combined_profile).select(
        *PROCESSED_CALLS
    )


def compute_call_weights(
    calls: DataFrame,
    sessions: DataFrame,
    known: DataFrame,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return one row per call with the `row_count` and `unassigned_rows` it has in `assign_calls`.

    Each call joins to at most one station interval instead of to individual sessions, so the cost
    does not grow with the number of overlapping or unclosed sessions.
    """
    matched = assign_calls(
        calls, materialize(_build_station_intervals(sessions)), known, profile
    )
    row_count = F.coalesce("running", F.lit(1))
    weight_columns = alias_columns(
        row_count=row_count, unassigned_rows=row_count - zero_if_null("with_agent")
    )
    return matched.select(*calls.columns, *weight_columns)


def with_weight_columns(processed: DataFrame) -> DataFrame:
    """Add the same weight columns as `compute_call_weights` to rows of the processed table."""
    weight_columns = {
        "row_count": F.lit(1),
        "unassigned_rows": F.isnull("agent_id").cast("int"),
    }
    return processed.withColumns(weight_columns)


def _build_station_intervals(sessions: DataFrame) -> DataFrame:
    """Build disjoint intervals per station, with `running` and `with_agent` session counts."""
    deltas = interval_deltas(
        sessions.dropna(subset="station_id"),
        AGENT_STATION_KEY,
        "login_time",
        "logout_time",
    )
    known_agent_delta = F.when(F.isnull("agent_id"), 0).otherwise(F.col("step"))
    net_deltas = deltas.groupBy("station_id", F.col("time").alias("login_time")).agg(
        *alias_columns(step=F.sum("step"), named_step=F.sum(known_agent_delta))
    )
    intervals = with_running_aggregates(
        net_deltas,
        ["station_id"],
        "login_time",
        time_bucket("login_time", WEEK),
        running=RunningAggregate(F.sum, "step"),
        with_agent=RunningAggregate(F.sum, "named_step"),
        logout_time=RunningAggregate(F.min, "login_time", exclusive=True, reverse=True),
    )
    return intervals.filter(F.col("running") > 0).drop("step", "named_step")


def _fill_missing_pickup(calls: DataFrame) -> DataFrame:
    """Add the pickup time as `_at`, filling nulls with a sentinel earlier than any real session."""
    return calls.withColumn("_at", F.coalesce(PICKUP_TIME_COL, min_timestamp()))


def _rename_station_key(sessions: DataFrame) -> DataFrame:
    return sessions.withColumnRenamed("station_id", STATION_COL)
