"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
floor(rate) times, plus once more with probability equal to the fractional part of the rate. The
random draw is a hash of the document, so results are deterministic across reruns and task retries.

Only built-in Spark functions are used. Sizes are aggregated map-side and no task processes all
sources, so each web domain can be its own source. Documents are only shuffled if there are too many
sources to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.columns import (
    ColumnOrName,
    hashed_uniform,
    false_if_null,
    alias_columns,
    zero_if_null,
    positive_part,
)
from ringdesk.llm.columns import index_range, pack_rows, unpack_rows, words
from ringdesk.operators.joins import lookup
from ringdesk.sources.scratch import materialize


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Assign weights by source name. The key `None` matches rows with a null source."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), weight)
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    weight_index = (F.col("source_rank") % len(weights)).cast("int")
    return F.lit([float(weight) for weight in weights])[weight_index]


def mix_sources(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Emit each row unchanged, as many times as `plan_mix` specifies for the same arguments."""
    return unpack_rows(replicate_rows(_build_mix_plan(docs, weight, **options)))


def plan_mix(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its number of `copies`.

    `weight` is an expression over the columns `source`, `source_size` and `source_rank`, such as
    `weights_by_name(...)` or `F.pow("source_size", 0.7)`. The options are:

    * `volume` (1.0): the output size as a multiple of the total input size.
    * `max_rate` (no limit): the maximum sampling rate per source. Any excess is redistributed to
      the other sources in proportion to their weights. If all are capped, the output is smaller.
    * `size` (the text's word count): a column of token counts.
    * `seed` (0), and the column names `key`, `source` and `text`.

    Rows with a null source are grouped as one source. Null or negative sizes and weights count as
    0, and a source with zero size or weight gets no copies. Rows with the same key, source and text
    get the same random draw. Documents are never split, regardless of length. Empty input returns
    an empty DataFrame. Other columns are preserved, and existing columns with an output name are
    overwritten.
    """
    output_cols = ("size", "source_size", "target", "copies")
    return unpack_rows(
        _build_mix_plan(docs, weight, **options), **{name: name for name in output_cols}
    )


def replicate_rows(plan_df: DataFrame) -> DataFrame:
    """Emit each row the number of times given by its `copies` column."""
    return unpack_rows(pack_rows(plan_df, copy=F.explode(index_range(F.col("copies")))))


def compute_source_targets(
    sources: DataFrame, weight: Column, volume: float, max_rate: float | None
) -> DataFrame:
    """Add a `target` size to a DataFrame with one row per `source` and its `source_size`.

    After redistribution, each target is min(cap, weight * scale), with one scale for all sources.
    """
    weighted_sources = _add_source_rank(sources).withColumn(
        "weight", positive_part(weight).cast("double")
    )
    max_rate_col = F.lit(max_rate).cast("double")
    weighted_sources = materialize(
        weighted_sources.withColumn("cap", F.col("source_size") * max_rate_col)
    )
    allocation = F.least(
        "cap", F.col("weight") * _solve_target_per_weight(weighted_sources, volume)
    )
    target = F.when(F.col("source_size") > 0, allocation).otherwise(0.0)
    return weighted_sources.select(*sources.columns, target.alias("target"))


def _add_source_rank(sources: DataFrame) -> DataFrame:
    """Add a 0-based `source_rank` by sorting range partitions and combining only their counts."""
    position_cols = alias_columns(
        part=F.spark_partition_id(), number=F.monotonically_increasing_id()
    )
    sorted_sources = materialize(
        sources.orderBy(F.asc_nulls_last("source")).select("*", *position_cols)
    )
    prior_partitions = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_sources.groupBy("part")
        .agg(*alias_columns(first=F.min("number"), count=F.count("*")))
        .select(
            "part",
            (
                zero_if_null(F.sum("count").over(prior_partitions)) - F.col("first")
            ).alias("shift"),
        )
    )
    rank = F.col("number") + F.col("shift")
    return lookup(sorted_sources, offsets, ["part"]).select(
        *sources.columns, rank.alias("source_rank")
    )


def _solve_target_per_weight(sources: DataFrame, volume: float) -> float:
    """Return the target size per unit of `weight` after redistributing any excess over `cap`.

    Each iteration runs one aggregation and can only increase the scale. The loop stops when no new
    source reaches its cap. This is Newton's method on a concave function, so it converges quickly.
    """
    is_eligible = (F.col("source_size") > 0) & (F.col("weight") > 0)
    scale, prev_num_capped = 0.0, None
    while True:
        is_capped = false_if_null(F.col("cap") <= F.col("weight") * scale)
        total_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            zero_if_null(F.sum(F.when(is_capped, F.col("cap")))),
            F.sum(F.when(is_eligible & ~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(scale, (volume * total_size - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _build_mix_plan(
    docs: DataFrame,
    weight: Column,
    *,
    volume: float = 1.0,
    max_rate: float | None = None,
    size: ColumnOrName | None = None,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    if volume < 0 or (max_rate or 0) < 0:
        raise ValueError("volume and max_rate must not be negative")
    sized_docs = pack_rows(
        docs,
        # Wrap the source in a struct to make the join key null-safe.
        origin=F.struct(F.col(source).cast("string").alias("source")),
        size=positive_part(F.size(words(text)) if size is None else size).cast(
            "bigint"
        ),
        draw=hashed_uniform(key, source, text, seed=seed),
    )
    sources = sized_docs.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    targets = compute_source_targets(sources, weight, volume, max_rate).select(
        F.struct("source").alias("origin"), "source_size", "target"
    )
    rate = zero_if_null(F.try_divide("target", "source_size"))
    num_copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("int")
    return lookup(sized_docs, targets, ["origin"]).withColumn("copies", num_copies)
