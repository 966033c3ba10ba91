"""Workload and agent performance reporting jobs over the processed call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import agents, traffic
from ringdesk.functions.scores import DEFAULT_WEIGHTS, Weights
from ringdesk.sources.csv_files import write_reports
from ringdesk.sources.scratch import materialize
from ringdesk.sources.tables import read_processed_calls


def run_busy_hours_job(
    spark: SparkSession,
    processed_path: str,
    output_dir: str,
    *,
    input_format: str = "csv",
) -> DataFrame:
    """Write `hourly_load` and `daily_load` to `output_dir` in time order, and return both."""
    processed = read_processed_calls(spark, processed_path, input_format)
    hourly_totals = materialize(traffic.aggregate_hourly_totals(processed))
    hourly_load = traffic.hourly_load(hourly_totals)
    daily_load = traffic.daily_load(hourly_totals)
    write_reports(output_dir, hourly_load=hourly_load, daily_load=daily_load)
    return traffic.busy_periods(hourly_totals)


def run_agent_performance_job(
    spark: SparkSession,
    processed_path: str,
    output_dir: str,
    weights: Weights = DEFAULT_WEIGHTS,
    *,
    input_format: str = "csv",
) -> DataFrame:
    """Write `agent_performance` and `leaderboards` to `output_dir`, and return the former."""
    processed = read_processed_calls(spark, processed_path, input_format)
    performance = materialize(agents.agent_performance(processed, weights))
    leaderboards = agents.build_leaderboards(performance)
    write_reports(output_dir, agent_performance=performance, leaderboards=leaderboards)
    return performance
