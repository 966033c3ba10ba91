"""Staffing analytics: shifts, session overlaps, coverage gaps and per-session workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    seconds_between,
    time_bucket,
    to_seconds,
)
from ringdesk.functions.columns import (
    false_if_null,
    alias_columns,
    zero_if_null,
    positive_part,
)
from ringdesk.operators.intervals import (
    BLOCK_COLUMNS,
    covers,
    join_covering,
    split_into_blocks,
    with_islands,
)
from ringdesk.operators.joins import lookup
from ringdesk.operators.levels import threshold_crossing, sweep_deltas
from ringdesk.operators.rows import union_by_name
from ringdesk.operators.running import (
    RunningAggregate,
    with_lead,
    with_running_aggregates,
)
from ringdesk.processing.cleaning import call_end
from ringdesk.processing.enrichment import (
    agent_count_deltas,
    session_count_deltas,
    staff_at_pickups,
    with_agent,
    with_staffing,
)
from ringdesk.processing.sessions import AGENT_STATION_KEY
from ringdesk.processing.stations import with_centre
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    DURATION_COL,
    PICKUP_TIME_COL,
    SESSIONS,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize


def find_session_overlaps(sessions: DataFrame) -> DataFrame:
    """Find pairs of overlapping sessions at the same station.

    When two sessions overlap, one contains the other's login time, so a range join of logins to
    sessions finds exactly the overlaps without comparing any other pairs.
    """
    valid_sessions = sessions.dropna(subset=AGENT_STATION_KEY).select(*SESSIONS)
    first_sessions = valid_sessions.toDF(
        "first_agent", "station_id", "first_login", "first_logout"
    )
    second_sessions = valid_sessions.toDF(
        "second_agent", "station_id", "second_login", "second_logout"
    )
    pairs = join_covering(
        second_sessions,
        first_sessions,
        "station_id",
        "second_login",
        "first_login",
        "first_logout",
    )
    overlap_end = F.least("first_logout", "second_logout")
    return pairs.filter(
        "first_login < second_login OR first_agent < second_agent"
    ).select(
        "station_id",
        "first_agent",
        "first_login",
        "second_agent",
        "second_login",
        *alias_columns(
            overlap_end=overlap_end,
            overlap_seconds=seconds_between("second_login", overlap_end),
        ),
    )


def find_coverage_gaps(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Find each station's unstaffed intervals between sessions and count the calls picked up in them."""
    station_key = ["station_id"]
    logins = (
        sessions.dropna(subset=station_key)
        .groupBy(*station_key, F.col("login_time").alias("gap_end"))
        .agg(
            *alias_columns(
                logout=F.max("logout_time"), is_open=F.max(F.isnull("logout_time"))
            )
        )
    )
    candidate_gaps = with_running_aggregates(
        logins,
        station_key,
        "gap_end",
        time_bucket("gap_end", WEEK),
        gap_start=RunningAggregate(F.max, "logout", exclusive=True),
        after_open=RunningAggregate(F.max, "is_open", exclusive=True),
    )
    gap_key = [*station_key, "gap_start", "gap_end"]
    gaps = materialize(
        candidate_gaps.filter("gap_start < gap_end AND NOT after_open").select(*gap_key)
    )
    pickups = calls.select(F.col(STATION_COL).alias("station_id"), PICKUP_TIME_COL)
    pickups_in_gaps = join_covering(
        pickups, gaps, "station_id", PICKUP_TIME_COL, "gap_start", "gap_end"
    )
    gap_seconds = seconds_between("gap_start", "gap_end")
    agg_exprs = alias_columns(
        gap_seconds=gap_seconds, calls_in_gap=F.count(PICKUP_TIME_COL)
    )
    return union_by_name(gaps, pickups_in_gaps).groupBy(*gap_key).agg(*agg_exprs)


def merge_sessions_into_shifts(
    sessions: DataFrame, max_break_seconds: int = HOUR
) -> DataFrame:
    """Merge each agent's closed sessions across all stations into shifts, allowing short breaks."""
    closed_sessions = with_agent(sessions).filter(F.col("logout_time").isNotNull())
    login_key = ["agent_id", "login_time"]
    logins = closed_sessions.groupBy(*login_key).agg(
        F.max("logout_time").alias("last_logout")
    )
    shift_logins = with_islands(
        logins, *login_key, "last_logout", max_break_seconds, slice_seconds=WEEK
    )
    shift_logins = materialize(
        shift_logins.withColumnRenamed("island_start", "shift_start")
    )
    shift_key = ["agent_id", "shift_start"]
    break_seconds = positive_part("gap_seconds")
    shifts = shift_logins.groupBy(*shift_key).agg(
        *alias_columns(
            shift_end=F.max("last_logout"), breaks=F.count_if(break_seconds > 0)
        ),
        F.sum(break_seconds).alias("break_seconds"),
    )
    session_counts = (
        lookup(
            closed_sessions,
            shift_logins.select(*login_key, "shift_start"),
            login_key,
            "inner",
        )
        .groupBy(*shift_key)
        .agg(
            *alias_columns(
                session_count=F.count("*"), station_count=F.count_distinct("station_id")
            )
        )
    )
    duty_seconds = seconds_between("shift_start", "shift_end") - F.col("break_seconds")
    return shifts.join(session_counts, shift_key).select(
        *shift_key,
        "shift_end",
        "session_count",
        "station_count",
        duty_seconds.alias("duty_seconds"),
        "breaks",
        "break_seconds",
    )


def compute_staffing_levels(sessions: DataFrame) -> DataFrame:
    """Count active sessions and distinct agents between consecutive login or logout events."""
    agent_key = ["agent_id"]
    deltas = (
        sweep_deltas(
            session_count_deltas(sessions, agent_key), agent_key, slice_seconds=WEEK
        )
        .groupBy(F.col("time").alias("change_time"))
        .agg(
            *alias_columns(sessions=F.sum("step"), agents=F.sum(threshold_crossing(1)))
        )
    )
    return with_running_aggregates(
        deltas,
        [],
        "change_time",
        time_bucket("change_time", DAY),
        active_sessions=RunningAggregate(F.sum, "sessions"),
        active_agents=RunningAggregate(F.sum, "agents"),
        next_change=RunningAggregate(
            F.min, "change_time", exclusive=True, reverse=True
        ),
    ).drop("sessions", "agents")


def attribute_calls_to_latest_login(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return one row per call, attributed to the latest login among the sessions active at pickup.

    A stale session is older than the one that replaced it, so the latest login identifies the
    agent most likely at the station. Ties go to the lowest agent id.
    """
    pickup_key = [STATION_COL, PICKUP_TIME_COL]
    sort_key = F.struct(
        -to_seconds("login_time"), "agent_id", "login_time", "logout_time"
    )
    blocks = materialize(
        _add_session_blocks(with_agent(sessions))
        .groupBy(F.col("station_id").alias(STATION_COL), *BLOCK_COLUMNS)
        .agg(*alias_columns(candidates=F.count("*"), best=F.min(sort_key)))
    )
    best_matches = (
        join_covering(
            calls.select(*pickup_key).distinct(), blocks, *pickup_key, *BLOCK_COLUMNS
        )
        .groupBy(*pickup_key)
        .agg(*alias_columns(candidates=F.sum("candidates"), best=F.min("best")))
        .select(
            *pickup_key,
            "candidates",
            "best.agent_id",
            "best.login_time",
            "best.logout_time",
        )
    )
    return lookup(calls, best_matches, pickup_key).select(
        "call_id",
        *pickup_key,
        zero_if_null("candidates").alias("candidates"),
        "agent_id",
        "login_time",
        false_if_null(call_end() > F.col("logout_time")).alias("ran_past_logout"),
    )


def count_agents_on_shift(
    calls: DataFrame, sessions: DataFrame, station_directory: DataFrame
) -> DataFrame:
    """Count the distinct agents logged in at each call's pickup, overall and in the call's centre."""
    centre_key = ["centre_id"]
    centre_calls = with_centre(
        calls.select("call_id", STATION_COL, PICKUP_TIME_COL), station_directory, "left"
    )
    centre_deltas = agent_count_deltas(
        with_centre(sessions, station_directory, station="station_id"), centre_key
    )
    overall_staffing, centre_staffing = run_concurrently(
        calls.sparkSession,
        lambda: staff_at_pickups(
            calls, agent_count_deltas(sessions), "agents_anywhere"
        ),
        lambda: staff_at_pickups(
            centre_calls, centre_deltas, "agents_in_centre", centre_key
        ),
    )
    enriched = with_staffing(
        with_staffing(centre_calls, centre_staffing), overall_staffing, profile=calls
    )
    agents_in_centre = F.when(F.col("centre_id").isNotNull(), F.col("agents_in_centre"))
    return enriched.select(
        *centre_calls.columns,
        "agents_anywhere",
        agents_in_centre.alias("agents_in_centre"),
    )


def compute_session_workload(sessions: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute each session's call count, handle time and longest interval without a pickup."""
    station_key = ["station_id"]
    block_key = ["station_id", *BLOCK_COLUMNS]
    pickup_totals = (
        calls.filter(F.col(PICKUP_TIME_COL).isNotNull())
        .groupBy(F.col(STATION_COL).alias("station_id"), PICKUP_TIME_COL)
        .agg(
            *alias_columns(
                calls=F.count("*"), handle_seconds=F.sum(positive_part(DURATION_COL))
            )
        )
    )
    pickups_with_next = with_lead(
        pickup_totals,
        station_key,
        PICKUP_TIME_COL,
        time_bucket(PICKUP_TIME_COL, DAY),
        next_pickup=PICKUP_TIME_COL,
    )
    pickups_with_next, blocks = run_concurrently(
        calls.sparkSession,
        lambda: materialize(pickups_with_next),
        lambda: materialize(_add_session_blocks(sessions)),
    )
    sum_exprs = alias_columns(
        calls=zero_if_null(F.sum("calls")),
        handle_seconds=zero_if_null(F.sum("handle_seconds")),
    )
    is_next_in_block = covers(*BLOCK_COLUMNS, "next_pickup")
    block_stats = (
        join_covering(
            pickups_with_next,
            blocks.select(*block_key).distinct(),
            *station_key,
            PICKUP_TIME_COL,
            *BLOCK_COLUMNS,
        )
        .groupBy(*block_key)
        .agg(
            *sum_exprs,
            *alias_columns(
                first_pickup=F.min(PICKUP_TIME_COL), last_pickup=F.max(PICKUP_TIME_COL)
            ),
            F.max(
                F.when(
                    is_next_in_block, seconds_between(PICKUP_TIME_COL, "next_pickup")
                )
            ).alias("quiet"),
            F.max(F.when(~is_next_in_block, F.col("next_pickup"))).alias("next_pickup"),
        )
    )
    longest_gap = F.greatest(
        seconds_between("login_time", F.coalesce(F.min("first_pickup"), "logout_time")),
        F.max("quiet"),
        F.max(seconds_between("last_pickup", F.least("next_pickup", "logout_time"))),
    )
    return (
        lookup(blocks, block_stats, block_key)
        .groupBy(*SESSIONS)
        .agg(
            *sum_exprs,
            *alias_columns(
                first_pickup=F.min("first_pickup"), last_pickup=F.max("last_pickup")
            ),
            longest_gap.alias("longest_quiet_seconds"),
        )
    )


def _add_session_blocks(sessions: DataFrame) -> DataFrame:
    return split_into_blocks(sessions, "station_id", "login_time", "logout_time")
