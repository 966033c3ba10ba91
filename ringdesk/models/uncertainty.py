"""Confidence intervals for agents' productivity scores."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import HOUR, seconds_between
from ringdesk.functions.columns import alias_columns
from ringdesk.operators.joins import lookup
from ringdesk.operators.rows import repartition_by_keys
from ringdesk.sources.schemas import DURATION_COL, PICKUP_TIME_COL, RING_TIME_COL
from ringdesk.sources.scratch import materialize_table, get_materialised_bytes

# Approximate number of distinct (duration, wait) pairs that one task resamples.
VALUES_PER_PART = 20_000
# Maximum number of random draws that a task holds in memory at a time.
DRAWS_PER_CHUNK = 1_000_000

RESAMPLE_SUMS_SCHEMA = (
    "agent_id string, calls bigint, talk array<bigint>, waited array<bigint>"
)
INTERVALS_SCHEMA = (
    "agent_id string, calls bigint, score double, score_low double, score_high double"
)


def bootstrap_score_intervals(
    processed: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each agent's absolute productivity score with a bootstrap confidence interval.

    Calls are counted by duration and wait, and each agent's counts are hashed into partitions of
    bounded size. Sampling calls with replacement is equivalent to drawing a sample size for each
    partition and then sampling within it. An agent's partitions share a seed for the first draw, so
    they can run independently. Most agents have one partition, whose task computes the interval
    directly.
    """

    def resample(row: tuple) -> np.ndarray:
        """Return talk and wait sums for a `_collect_value_arrays` row: observed, then per resample."""
        order = np.lexsort((row.waited, row.talk))
        counts = row.calls[order]
        times = np.column_stack([row.talk, row.waited])[order]
        agent_seed = [seed, zlib.crc32(row.agent_id.encode())]
        sample_sizes = np.full(num_resamples, counts.sum())
        if row.sizes is not None:
            agent_rng = np.random.default_rng(agent_seed)
            total_calls = row.sizes.sum()
            allocations = agent_rng.multinomial(
                total_calls, row.sizes / total_calls, num_resamples
            )
            sample_sizes = allocations[:, np.searchsorted(row.parts, row.part)]
        partition_rng = np.random.default_rng([*agent_seed, 1 + int(row.part)])
        probs = counts / counts.sum()
        chunks = np.array_split(
            sample_sizes, 1 + len(counts) * num_resamples // DRAWS_PER_CHUNK
        )
        return np.vstack(
            [
                counts @ times,
                *(partition_rng.multinomial(n, probs) @ times for n in chunks),
            ]
        ).T

    def compute_interval(agent_id: str, num_calls: int, sums: np.ndarray) -> tuple:
        mean_talk, mean_wait = sums / num_calls
        scores = HOUR / mean_talk / (1 + mean_wait / HOUR)
        bounds = np.quantile(scores[1:], [(1 - confidence) / 2, (1 + confidence) / 2])
        return agent_id, num_calls, scores[0], *bounds

    def bootstrap_agents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            rows = batch.itertuples()
            yield pd.DataFrame(
                compute_interval(r.agent_id, r.calls.sum(), resample(r)) for r in rows
            )

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([(row.agent_id, row.calls.sum(), *resample(row))])

    def merge_partial_sums(partials: pd.DataFrame) -> pd.DataFrame:
        sums = np.array(
            [np.stack(partials[name]).sum(axis=0) for name in ("talk", "waited")]
        )
        return pd.DataFrame(
            [
                compute_interval(
                    partials["agent_id"].iloc[0], partials["calls"].sum(), sums
                )
            ]
        )

    frequencies = _count_value_frequencies(processed)
    partition_counts = frequencies.groupBy("agent_id").agg(
        F.ceil(F.count("*") / VALUES_PER_PART).alias("parts")
    )
    skewed_agents = materialize_table(partition_counts.where(F.col("parts") > 1))
    unskewed = _collect_value_arrays(
        lookup(frequencies, skewed_agents, ["agent_id"], "left_anti").withColumn(
            "part", F.lit(0)
        )
    )
    null_sizes = F.lit(None).cast("array<bigint>")
    intervals = unskewed.withColumn("sizes", null_sizes).mapInPandas(
        bootstrap_agents, INTERVALS_SCHEMA
    )
    if not get_materialised_bytes(skewed_agents):
        return intervals
    sums = _partition_values(
        lookup(frequencies, skewed_agents, ["agent_id"], "inner")
    ).mapInPandas(compute_partial_sums, RESAMPLE_SUMS_SCHEMA)
    return intervals.union(
        sums.groupBy("agent_id").applyInPandas(merge_partial_sums, INTERVALS_SCHEMA)
    )


def _count_value_frequencies(processed: DataFrame) -> DataFrame:
    """Count each agent's `calls` per distinct (`talk`, `waited`) pair."""
    duration = F.col(DURATION_COL)
    wait = seconds_between(RING_TIME_COL, PICKUP_TIME_COL)
    return materialize_table(
        processed.dropna(subset=["agent_id", "call_id"])
        .where((duration > 0) & (wait >= 0))
        .groupBy("agent_id", *alias_columns(talk=duration, waited=wait))
        .agg(F.count("*").alias("calls"))
    )


def _partition_values(frequencies: DataFrame) -> DataFrame:
    """Hash each agent's values into `parts` partitions and collect each partition into arrays.

    Each output row also lists the IDs (`parts`) and call counts (`sizes`) of all the agent's partitions.
    """
    partitioned = frequencies.withColumn(
        "part", F.pmod(F.xxhash64("talk", "waited"), "parts")
    )
    sorted_partitions = F.sort_array(F.collect_list(F.struct("part", "size")))
    partition_sizes = (
        partitioned.groupBy("agent_id", "part")
        .agg(F.sum("calls").alias("size"))
        .groupBy("agent_id")
        .agg(
            *alias_columns(
                parts=sorted_partitions["part"], sizes=sorted_partitions["size"]
            )
        )
    )
    return lookup(_collect_value_arrays(partitioned), partition_sizes, ["agent_id"])


def _collect_value_arrays(frequencies: DataFrame) -> DataFrame:
    """Return one row per agent and `part`, with arrays of `talk`, `waited` and `calls`."""
    keys = ["agent_id", "part"]
    value_cols = ["talk", "waited", "calls"]
    return (
        repartition_by_keys(frequencies, *keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*value_cols)).alias("values"))
        .select(*keys, *(f"values.{name}" for name in value_cols))
    )
