"""Load over time for the whole operation and for single stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    to_local_date,
    seconds_between,
    time_bucket,
    time_bucket_start,
)
from ringdesk.functions.columns import alias_columns, zero_if_null, positive_part
from ringdesk.functions.scores import erlangs_per_agent
from ringdesk.operators.intervals import with_islands
from ringdesk.operators.joins import lookup
from ringdesk.operators.levels import interval_deltas, daily_level_histograms
from ringdesk.operators.ranking import SCORE_DECIMALS
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import call_end
from ringdesk.processing.enrichment import agent_count_deltas, session_count_deltas
from ringdesk.sources.schemas import (
    DURATION_COL,
    AGENT_COUNT_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize

# The sums behind the load of a period. They add up across batches, and from hours to days.
LOAD_TOTALS = (
    "row_count",
    "call_count",
    "handle_seconds",
    "handled_rows",
    "agent_total",
)


def aggregate_hourly_totals(
    processed: DataFrame, weight: str | None = None
) -> DataFrame:
    """The `LOAD_TOTALS` per `hour_start` of pickup; unknown pickup times form one null hour.

    With `weight`, each row stands for as many as that column says.
    """
    rows = F.col(weight) if weight else F.lit(1)

    def having(name: str) -> Column:
        return F.sum(F.when(F.isnull(name), 0).otherwise(rows))

    return (
        processed.groupBy(time_bucket(PICKUP_TIME_COL, HOUR).alias("slot"))
        .agg(
            *alias_columns(row_count=F.sum(rows), call_count=having("call_id")),
            *alias_columns(
                handle_seconds=F.sum(rows * F.col(DURATION_COL)),
                handled_rows=having(DURATION_COL),
            ),
            F.sum(rows * F.col(AGENT_COUNT_COL)).alias("agent_total"),
        )
        .select(time_bucket_start("slot", HOUR).alias("hour_start"), *LOAD_TOTALS)
    )


def add_load_metrics(totals: DataFrame, period_seconds: int) -> DataFrame:
    """Add mean handling time, mean staff and Erlangs per agent to the totals of periods."""
    means = {
        "avg_handle_time": F.try_divide("handle_seconds", "handled_rows"),
        "avg_agents": F.try_divide("agent_total", "row_count"),
    }
    return totals.withColumns(means).withColumn(
        "erlangs", erlangs_per_agent(period_seconds)
    )


def hourly_load(totals: DataFrame) -> DataFrame:
    """From `hourly_totals`, the load of each hour that has calls, in time order."""
    hours = totals.withColumnRenamed("hour_start", "period_start")
    return _build_load_series(hours, HOUR, F.hour("period_start").alias("pickup_hour"))


def daily_load(totals: DataFrame) -> DataFrame:
    """From `hourly_totals`, the load of each day that has calls, in time order."""
    midnight = to_local_date("hour_start").cast("timestamp_ntz").alias("period_start")
    days = totals.groupBy(midnight).agg(
        *(F.sum(name).alias(name) for name in LOAD_TOTALS)
    )
    return _build_load_series(days, DAY)


def busy_periods(totals: DataFrame) -> DataFrame:
    """The hourly and then the daily load in one table, told apart by `grain`."""
    hours = hourly_load(totals).select(F.lit("hour").alias("grain"), "*")
    days = daily_load(totals).withColumn("grain", F.lit("day"))
    return union_by_name(hours, days).orderBy(F.desc("grain"), "period_start")


def _build_load_series(
    totals: DataFrame, period_seconds: int, *labels: Column
) -> DataFrame:
    return (
        add_load_metrics(totals, period_seconds)
        .select(
            "period_start",
            to_local_date("period_start").alias("pickup_date"),
            *labels,
            "call_count",
            "avg_handle_time",
            "avg_agents",
            "erlangs",
        )
        .orderBy("period_start")
    )


def compute_weekly_load_profile(totals: DataFrame) -> DataFrame:
    """From `hourly_totals`, the mean and worst load of each weekday and hour, ranked."""
    weekday = F.weekday(to_local_date("hour_start")) + 1
    profile = (
        add_load_metrics(totals.dropna(subset="hour_start"), HOUR)
        .groupBy(*alias_columns(iso_weekday=weekday, pickup_hour=F.hour("hour_start")))
        .agg(
            *alias_columns(hours_seen=F.count("*"), mean_calls=F.avg("call_count")),
            *alias_columns(mean_erlangs=F.avg("erlangs"), max_erlangs=F.max("erlangs")),
        )
    )
    # A week has 168 hours, so one window can rank them all.
    by_load = Window.orderBy(F.round("mean_erlangs", SCORE_DECIMALS).desc())
    return profile.withColumn("load_rank", F.rank().over(by_load))


def build_management_rollup(processed: DataFrame, directory: DataFrame) -> DataFrame:
    """Volume, agents, handling and waiting per station, centre and region, and overall."""
    wait = seconds_between(RING_TIME_COL, PICKUP_TIME_COL)
    seats = processed.groupBy(F.col(STATION_COL).alias("station_id"), "agent_id").agg(
        *alias_columns(
            rows=F.count("*"), handle=F.sum(DURATION_COL), handled=F.count(DURATION_COL)
        ),
        *alias_columns(wait=F.sum(wait), waited=F.count(wait)),
    )
    grain = (
        F.when(F.grouping("region_name") == 1, "all")
        .when(F.grouping("centre_id") == 1, "region")
        .when(F.grouping("station_id") == 1, "centre")
        .otherwise("station")
    )
    measures = {
        "row_count": F.sum("rows"),
        "unassigned": zero_if_null(F.sum(F.when(F.isnull("agent_id"), F.col("rows")))),
        "agents": F.count_distinct("agent_id"),
        "avg_handle_time": F.try_divide(F.sum("handle"), F.sum("handled")),
        "avg_wait_time": F.try_divide(F.sum("wait"), F.sum("waited")),
    }
    levels = ["region_name", "centre_id", "station_id"]
    return (
        lookup(materialize(seats), directory, ["station_id"])
        .rollup(*levels)
        .agg(*alias_columns(grain=grain, **measures))
        .select("grain", *levels, *measures)
    )


def compute_time_weighted_load(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per hour with pickups, the talk time inside it against the time agents were on duty in it."""
    talk = interval_deltas(
        calls,
        [],
        PICKUP_TIME_COL,
        add_seconds(PICKUP_TIME_COL, positive_part(DURATION_COL)),
    )
    steps = union_by_name(
        talk.withColumnRenamed("step", "talk"), agent_count_deltas(sessions)
    )
    pickups = F.count_if(F.col("talk") > 0).alias("calls")
    hours = daily_level_histograms(
        steps, [], HOUR, pickups, talk_seconds="talk", agent_seconds="step"
    )
    return hours.filter(F.col("calls") > 0).select(
        time_bucket_start("slot", HOUR).alias("hour_start"),
        "calls",
        "talk_seconds",
        "agent_seconds",
        F.try_divide("talk_seconds", "agent_seconds").alias("occupancy"),
    )


def find_overload_episodes(calls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Runs of hours in which a station took on more work than its sessions had time for."""
    station = ["station_id"]
    work = calls.select(
        *alias_columns(
            station_id=F.col(STATION_COL),
            time=F.col(PICKUP_TIME_COL),
            work=positive_part(DURATION_COL),
        )
    )
    rows = union_by_name(work, session_count_deltas(sessions, station)).dropna(
        subset=[*station, "time"]
    )
    hours = daily_level_histograms(
        rows, station, HOUR, F.sum("work").alias("work"), capacity="step"
    )
    # Consecutive hours keep the same distance from their position among the overloaded ones.
    episode = F.col("slot") - F.row_number().over(
        Window.partitionBy(*station).orderBy("slot")
    )
    return (
        hours.filter(F.col("work") > F.col("capacity"))
        .withColumn("episode", episode)
        .groupBy(*station, "episode")
        .agg(
            *alias_columns(
                episode_start=time_bucket_start(F.min("slot"), HOUR),
                hour_count=F.count("*"),
            ),
            *alias_columns(
                work_seconds=F.sum("work"), capacity_seconds=F.sum("capacity")
            ),
            F.try_divide(F.sum("work"), F.sum("capacity")).alias("erlangs_per_agent"),
        )
        .drop("episode")
    )


def build_call_intervals(calls: DataFrame) -> DataFrame:
    """Each cleaned call with a duration of 0 or more as a busy spell of its own."""
    return calls.filter(F.col(DURATION_COL) >= 0).select(
        *alias_columns(
            station_id=F.col(STATION_COL),
            spell_start=F.col(PICKUP_TIME_COL),
            spell_end=call_end(),
        ),
        *alias_columns(calls=F.lit(1), talk_seconds=F.col(DURATION_COL)),
    )


def merge_busy_intervals(spells: DataFrame, pause_seconds: int = 60) -> DataFrame:
    """Join a station's spells wherever they overlap or lie less than `pause_seconds` apart."""
    sums = alias_columns(
        spell_end=F.max("spell_end"),
        calls=F.sum("calls"),
        talk_seconds=F.sum("talk_seconds"),
    )
    starts = spells.groupBy("station_id", "spell_start").agg(*sums)
    chained = with_islands(
        starts, "station_id", "spell_start", "spell_end", pause_seconds - 1
    )
    return chained.groupBy(
        "station_id", F.col("island_start").alias("spell_start")
    ).agg(*sums)
