"""Estimating separate agent and station effects on call duration."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import alias_columns
from ringdesk.operators.joins import prepare_join
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.enrichment import with_agent
from ringdesk.sources.schemas import DURATION_COL, STATION_COL
from ringdesk.sources.scratch import materialize, materialize_table

MAX_ITERATIONS = 500


def fit_pace_factors(
    processed: DataFrame, penalty: float = 0.1, tolerance: float = 5e-4
) -> DataFrame:
    """Return a `pace_factor` for each agent and station; values above 1 mean longer calls.

    Fits centred log duration as an agent effect plus a station effect by ridge regression, with each
    row adding `penalty` times both squared effects to the loss. Calls are first aggregated by agent
    and station. Alternating least squares with momentum then refits the agent and station effects
    in turn until every effect is guaranteed to be within `tolerance` of the optimum.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    pair_stats = materialize_table(
        with_agent(processed)
        .filter(F.col(DURATION_COL) > 0)
        .groupBy(*alias_columns(agent=F.col("agent_id"), station=F.col(STATION_COL)))
        .agg(*alias_columns(calls=F.count("*"), y=F.avg(F.log(DURATION_COL))))
    )
    global_mean = pair_stats.agg(_weighted_mean(F.col("y"))).first()[0] or 0.0
    fitted_effect = _weighted_mean(F.col("y") - global_mean - F.col("effect")) / (
        1 + penalty
    )
    initial_effects = {
        kind: materialize(
            pair_stats.select(kind, F.lit(0.0).alias("effect")).distinct()
        )
        for kind in ("agent", "station")
    }
    prepared_joins = {
        kind: prepare_join(pair_stats, df, [kind])
        for kind, df in initial_effects.items()
    }
    effect_aggs = alias_columns(calls=F.sum("calls"), effect=fitted_effect)

    def fit_agent_effects(station_effects: DataFrame) -> DataFrame:
        joined = prepared_joins["station"](station_effects.select("station", "effect"))
        return joined.groupBy("agent").agg(*effect_aggs)

    def run_iteration(estimates: DataFrame) -> DataFrame:
        joined = prepared_joins["agent"](
            fit_agent_effects(estimates).select("agent", "effect")
        )
        state_aggs = alias_columns(before=F.max("before"), step=F.max("step"))
        combined = union_by_name(
            joined, estimates.withColumnRenamed("effect", "before")
        )
        return materialize(combined.groupBy("station").agg(*effect_aggs, *state_aggs))

    # Without momentum, an iteration reduces the maximum error by at least this fraction. This bounds
    # the error in terms of the update and gives the optimal step size and momentum for Polyak's
    # heavy-ball method.
    min_error_reduction = 1 - (1 + penalty) ** -2
    step_size = (2 / (1 + math.sqrt(min_error_reduction))) ** 2
    momentum = (math.sqrt(step_size) - 1) ** 2
    delta = F.col("effect") - F.col("before")
    step = step_size * delta + momentum * F.col("step")

    estimates = initial_effects["station"].withColumn("step", F.lit(0.0))
    for _ in range(MAX_ITERATIONS):
        station_effects = run_iteration(estimates)
        if station_effects.filter(
            F.abs(delta) > tolerance * min_error_reduction
        ).isEmpty():
            agent_effects = fit_agent_effects(station_effects)
            return union_by_name(
                _to_pace_factors(agent_effects, "agent"),
                _to_pace_factors(station_effects, "station"),
            )
        estimates = station_effects.select(
            "station", *alias_columns(effect=F.col("before") + step, step=step)
        )
    raise RuntimeError(f"the effects did not settle in {MAX_ITERATIONS} sweeps")


def _weighted_mean(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("calls") * value), F.sum("calls"))


def _to_pace_factors(effects: DataFrame, kind: str) -> DataFrame:
    member_cols = alias_columns(member_kind=F.lit(kind), member_id=F.col(kind))
    return effects.select(*member_cols, "calls", F.exp("effect").alias("pace_factor"))
