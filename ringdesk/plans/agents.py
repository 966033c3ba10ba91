"""Agent statistics, scores and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import agents
from ringdesk.jobs.insights import run_agent_performance_job
from ringdesk.operators.ranking import with_ranks, with_min_max_scaled
from ringdesk.plans.logs import Logs, resolve_output_dir
from ringdesk.processing.enrichment import attribute_calls_to_agents
from ringdesk.sources.csv_files import write_csv

HOURS = ("total_handle_time_hr", "avg_wait_time_hr")


def agent_performance_job(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the agent performance job on a CSV export of processed calls and return scores and ranks."""
    output_dir = resolve_output_dir(spark, store_dir)
    write_csv(Logs(spark, data_dir).processed(), f"{output_dir}/processed_calls")
    return run_agent_performance_job(spark, f"{output_dir}/processed_calls", output_dir)


def agent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's call count, total and mean handle time, and mean wait time."""
    return _load_agent_scores(spark, data_dir).select("agent_id", *agents.STATISTICS)


def agent_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by productivity index, min-max scaled to [0, 1]."""
    productivity = _load_agent_scores(spark, data_dir).select(
        "agent_id", "productivity_index"
    )
    rescaled = with_min_max_scaled(
        productivity, "productivity_index", "productivity_index_norm"
    )
    return with_ranks(rescaled, rank_nrpi="productivity_index_norm")


def agent_absolute_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by calls per hour of handle time, penalised for wait time."""
    columns = [
        "agent_id",
        "total_calls",
        *HOURS,
        "calls_per_hour",
        "absolute_productivity",
    ]
    return with_ranks(
        _load_agent_scores(spark, data_dir).select(*columns),
        rank_aps="absolute_productivity",
    )


def agent_composite_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by composite score and include its three components."""
    component_cols = ["calls_per_hour", "inv_handle_time", "inv_wait_time"]
    columns = ["agent_id", *HOURS, *component_cols, "composite_score"]
    return with_ranks(
        _load_agent_scores(spark, data_dir).select(*columns),
        rank_composite="composite_score",
    )


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 agents by absolute productivity and by composite score."""
    return agents.build_leaderboards(_load_agent_scores(spark, data_dir))


def composite_weight_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of each agent's composite rank to the score weights."""
    return agents.compute_weight_sensitivity(Logs(spark, data_dir).credited())


def agent_centre_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents within each centre."""
    logs = Logs(spark, data_dir)
    return agents.rank_agents_by_centre(logs.credited(), logs.directory)


def agent_weekly_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents weekly by absolute productivity, with week-over-week rank changes."""
    return agents.compute_weekly_rank_changes(Logs(spark, data_dir).credited())


def agent_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each agent's daily on-duty time is spent on single or concurrent calls."""
    logs = Logs(spark, data_dir)
    return agents.compute_daily_occupancy(
        attribute_calls_to_agents(logs.calls, logs.sessions), logs.sessions
    )


def call_review_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = 0
) -> DataFrame:
    """Return an unbiased, reproducible sample of calls per agent for quality review."""
    return agents.sample_calls_for_review(Logs(spark, data_dir).credited(), size, seed)


def _load_agent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return agents.add_agent_scores(
        agents.aggregate_agent_totals(Logs(spark, data_dir).credited())
    )
