"""Agent statistics, productivity scores and rankings.

`processed_calls` always holds rows of the processed call table; rows without an agent are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.clock import (
    DAY,
    to_local_date,
    seconds_between,
    time_bucket_start,
    week_start,
)
from ringdesk.functions.columns import ColumnOrName, alias_columns, zero_if_null
from ringdesk.functions.scores import (
    DEFAULT_WEIGHTS,
    Weights,
    composite_score,
    productivity_measures,
)
from ringdesk.operators.levels import daily_levels, interval_deltas, seconds_at_least
from ringdesk.operators.ranking import (
    SCORE_DECIMALS,
    top_per_group,
    with_ranks,
    with_min_max_scaled,
)
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import call_end
from ringdesk.processing.enrichment import session_count_deltas, with_agent
from ringdesk.processing.stations import with_centre
from ringdesk.sources.schemas import (
    CALL_LOG,
    DURATION_COL,
    PICKUP_TIME_COL,
    RING_TIME_COL,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize

# The totals that all scores derive from. Unlike averages, they are additive across days and batches.
AGENT_TOTALS = (
    "row_count",
    "total_calls",
    "handle_seconds",
    "handled_rows",
    "wait_seconds",
    "waited_rows",
)

STATISTICS = ("total_calls", "total_handle_time", "avg_handle_time", "avg_wait_time")


def aggregate_agent_totals(
    processed_calls: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Aggregate `AGENT_TOTALS` by agent and any additional `group_cols`."""
    wait_seconds = seconds_between(RING_TIME_COL, PICKUP_TIME_COL)
    return (
        with_agent(processed_calls)
        .groupBy(*group_cols, "agent_id")
        .agg(
            *alias_columns(row_count=F.count("*"), total_calls=F.count("call_id")),
            *alias_columns(
                handle_seconds=zero_if_null(F.sum(DURATION_COL)),
                handled_rows=F.count(DURATION_COL),
            ),
            *alias_columns(
                wait_seconds=zero_if_null(F.sum(wait_seconds)),
                waited_rows=F.count(wait_seconds),
            ),
        )
    )


def add_agent_scores(
    totals: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add the `STATISTICS` and every score that does not depend on other agents."""
    statistics = {
        "total_handle_time": F.when(F.col("handled_rows") > 0, F.col("handle_seconds")),
        "avg_handle_time": F.try_divide("handle_seconds", "handled_rows"),
        "avg_wait_time": F.try_divide("wait_seconds", "waited_rows"),
    }
    return (
        totals.withColumns(statistics)
        .withColumns(productivity_measures())
        .withColumn("composite_score", composite_score(weights))
    )


def agent_performance(
    processed_calls: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute each agent's statistics, three productivity scores and rank by each score."""
    scored = add_agent_scores(aggregate_agent_totals(processed_calls), weights)
    ranked = with_ranks(
        with_min_max_scaled(scored, "productivity_index", "productivity_index_norm"),
        rank_nrpi="productivity_index_norm",
        rank_aps="absolute_productivity",
        rank_composite="composite_score",
    )
    return ranked.select(
        "agent_id",
        *STATISTICS,
        *("productivity_index", "productivity_index_norm", "rank_nrpi"),
        *("calls_per_hour", "absolute_productivity", "rank_aps"),
        *("inv_handle_time", "inv_wait_time", "composite_score", "rank_composite"),
    )


def build_leaderboards(scored: DataFrame, top_n: int = 50) -> DataFrame:
    """Return the `top_n` scored agents by absolute productivity and by composite score."""
    score_cols = alias_columns(
        absolute=F.col("absolute_productivity"), composite=F.col("composite_score")
    )
    entries = scored.unpivot(
        ["agent_id", "total_calls"], score_cols, "board", "score"
    ).dropna()
    order_by = [F.round("score", SCORE_DECIMALS).desc(), "agent_id"]
    top_entries = top_per_group(entries, ["board"], order_by, top_n)
    return top_entries.select("board", "place", "agent_id", "score", "total_calls")


def compute_weight_sensitivity(
    processed_calls: DataFrame, steps: int = 10
) -> DataFrame:
    """Summarise each agent's composite rank over a grid of positive weights spaced `1 / steps` apart."""
    weight_grid = [
        Weights(i / steps, j / steps, (steps - i - j) / steps)
        for i in range(1, steps)
        for j in range(1, steps - i)
    ]
    scenario_weights = [
        list(weights) for weights in dict.fromkeys([DEFAULT_WEIGHTS, *weight_grid])
    ]
    score = composite_score(Weights(*(F.col("weights")[index] for index in range(3))))
    scenarios = (
        add_agent_scores(aggregate_agent_totals(processed_calls))
        .dropna(subset="composite_score")
        .select("*", F.posexplode(F.lit(scenario_weights)).alias("scenario", "weights"))
        .select("agent_id", "scenario", score.alias("score"))
    )
    is_default = F.col("scenario") == 0
    grid_rank = (
        F.col("rank")
        if DEFAULT_WEIGHTS in weight_grid
        else F.when(~is_default, F.col("rank"))
    )
    return (
        with_ranks(scenarios, ["scenario"], rank="score")
        .groupBy("agent_id")
        .agg(
            F.max(F.when(is_default, F.col("rank"))).alias("default_rank"),
            *alias_columns(
                best_rank=F.min(grid_rank),
                worst_rank=F.max(grid_rank),
                mean_rank=F.avg(grid_rank),
            ),
            F.count_if(grid_rank <= 10).cast("int").alias("top_ten_count"),
        )
    )


def rank_agents_by_centre(
    processed_calls: DataFrame, station_directory: DataFrame
) -> DataFrame:
    """Rank agents within each centre where they took calls."""
    centre_key = ["centre_id"]
    totals = (
        with_centre(
            materialize(aggregate_agent_totals(processed_calls, STATION_COL)),
            station_directory,
        )
        .groupBy(*centre_key, "agent_id")
        .agg(*(F.sum(name).alias(name) for name in AGENT_TOTALS))
    )
    scored = add_agent_scores(totals).select(
        *centre_key, "agent_id", "total_calls", "productivity_index"
    )
    normalised = with_min_max_scaled(
        scored,
        "productivity_index",
        "productivity_index_norm",
        centre_key,
        size_as="centre_agents",
    )
    ranked = with_ranks(normalised, centre_key, centre_rank="productivity_index_norm")
    return ranked.select(
        *scored.columns, "productivity_index_norm", "centre_rank", "centre_agents"
    )


def compute_weekly_rank_changes(processed_calls: DataFrame) -> DataFrame:
    """Rank agents weekly by absolute productivity and compute the week-over-week rank gain."""
    weekly_totals = aggregate_agent_totals(
        processed_calls.dropna(subset=PICKUP_TIME_COL),
        week_start(PICKUP_TIME_COL).alias("week_start"),
    )
    scored = add_agent_scores(weekly_totals).select(
        "week_start", "agent_id", "total_calls", "absolute_productivity"
    )
    agent_window = Window.partitionBy("agent_id").orderBy(F.unix_date("week_start"))
    return (
        with_ranks(scored, ["week_start"], week_rank="absolute_productivity")
        .withColumn(
            "previous_rank", F.max("week_rank").over(agent_window.rangeBetween(-7, -7))
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("week_rank"))
    )


def compute_daily_occupancy(
    processed_calls: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Compute busy time, concurrent-call time, duty time and occupancy per agent and day with calls."""
    agent_key = ["agent_id"]
    calls = with_agent(processed_calls).filter(F.col(DURATION_COL) > 0)
    calls = calls.select(
        *CALL_LOG, *agent_key, PICKUP_TIME_COL, DURATION_COL
    ).distinct()
    talk_deltas = interval_deltas(
        calls, agent_key, PICKUP_TIME_COL, call_end()
    ).withColumnRenamed("step", "talk")
    duty_deltas = session_count_deltas(sessions, agent_key).withColumnRenamed(
        "step", "duty"
    )
    state_durations = {
        "busy_seconds": seconds_at_least("talk", 1),
        "juggling_seconds": seconds_at_least("talk", 2),
        "duty_seconds": seconds_at_least("duty", 1),
    }
    daily_stats = daily_levels(
        union_by_name(talk_deltas, duty_deltas),
        agent_key,
        ["talk", "duty"],
        calls=F.col("talk") > 0,
    )
    daily_stats = daily_stats.filter(F.col("calls") > 0).withColumns(state_durations)
    return daily_stats.select(
        *agent_key,
        to_local_date(time_bucket_start("day", DAY)).alias("work_date"),
        "calls",
        *state_durations,
        F.try_divide("busy_seconds", "duty_seconds").alias("occupancy"),
    )


def sample_calls_for_review(
    processed_calls: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` distinct calls per agent, deterministically for a `seed`.

    `weight` is the sampling weight: the number of the agent's calls each sampled call represents.
    """
    agent_calls = processed_calls.select("agent_id", "call_id").dropna().distinct()
    sample_hash = F.xxhash64(F.lit(seed), "agent_id", "call_id")
    sampled = top_per_group(
        agent_calls, ["agent_id"], [sample_hash, "call_id"], sample_size
    ).drop("place")
    call_counts = agent_calls.groupBy("agent_id").agg(F.count("*").alias("agent_calls"))
    weight = F.col("agent_calls") / F.least("agent_calls", F.lit(sample_size))
    return sampled.join(call_counts, "agent_id").withColumn("weight", weight)
