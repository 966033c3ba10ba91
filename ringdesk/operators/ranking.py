"""Ranks, order statistics and rescaling over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, alias_columns, zero_if_null
from ringdesk.operators.joins import lookup
from ringdesk.operators.running import RunningAggregate, with_running_aggregates
from ringdesk.sources.scratch import materialize

# Scores are rounded to this many decimals so that floating-point error cannot break ties.
SCORE_DECIMALS = 12
# Number of child bands in each score band.
BANDS = 10 ** (SCORE_DECIMALS // 2)
VALUES_PER_SLICE = 65_536


def with_ranks(
    rows: DataFrame, keys: Sequence[str] = (), **scores: ColumnOrName
) -> DataFrame:
    """Add one rank column per keyword: highest score first, nulls last, gaps after ties.

    `rank()` over a window would sort a whole group in one task. Instead, each score is bucketed
    into nested bands (integer part, millionths, exact value), and higher-scoring rows are counted
    across the sibling bands at each depth. Rows must be distinct.
    """
    rows = materialize(rows)
    bands = [
        band for name, score in scores.items() for band in _nested_bands(name, score)
    ]
    banded = rows.select("*", F.inline(F.array(*bands)))
    partition_cols = [*keys, "_rank", "_depth", "_parent"]
    window = RunningAggregate(F.sum, "count", exclusive=True, reverse=True).frame(
        partition_cols, "_band"
    )
    higher_counts = (
        banded.groupBy(*partition_cols, "_band")
        .count()
        .select(*partition_cols, "_band", F.sum("count").over(window).alias("_ahead"))
        .dropna(subset="_ahead")
    )
    ranks = {
        name: (
            1 + zero_if_null(F.sum(F.when(F.col("_rank") == name, F.col("_ahead"))))
        ).cast("int")
        for name in scores
    }
    return (
        lookup(banded, higher_counts, [*partition_cols, "_band"])
        .groupBy(*rows.columns)
        .agg(*alias_columns(**ranks))
    )


def _nested_bands(name: str, score: ColumnOrName) -> list[Column]:
    exact = F.coalesce(F.round(score, SCORE_DECIMALS), F.lit(float("-inf")))
    millionths = F.floor(exact * BANDS).cast("double")
    integer_part = F.floor(millionths / BANDS).cast("double")
    levels = [F.lit(0.0), integer_part, millionths, exact]
    return [
        F.struct(
            *alias_columns(
                _rank=F.lit(name), _depth=F.lit(depth), _parent=parent, _band=band
            )
        )
        for depth, (parent, band) in enumerate(zip(levels, levels[1:]))
    ]


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so each input partition sends at most `limit`
    rows per group (for limits up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_min_max_scaled(
    rows: DataFrame,
    value: str,
    output_col: str,
    keys: Sequence[str] = (),
    size_as: str | None = None,
) -> DataFrame:
    """Add `value` min-max scaled to [0, 1] per group; null if the group's values are all equal.

    `size_as` names an optional extra column for the group's row count.
    """
    rows = materialize(rows)
    group_stats = F.struct(
        *alias_columns(low=F.min(value), high=F.max(value), size=F.count("*"))
    ).alias("_group")
    if keys:
        with_stats = lookup(rows, rows.groupBy(*keys).agg(group_stats), keys)
    else:
        with_stats = rows.withColumn("_group", rows.select(group_stats).scalar())
    low = F.col("_group.low")
    high = F.col("_group.high")
    new_columns = {output_col: F.try_divide(F.col(value) - low, high - low)}
    if size_as:
        new_columns[size_as] = F.col("_group.size")
    return with_stats.withColumns(new_columns).drop("_group")


def exact_percentiles(
    rows: DataFrame, keys: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Return `value_count` and one nearest-rank percentile per keyword for each key.

    A percentile is the value at position ceil(n * percent / 100). It is computed from a histogram
    of `value`, which must hold non-null integers, so no group is ever collected.
    """
    histogram = with_running_aggregates(
        rows.groupBy(*keys, value).count(),
        keys,
        value,
        F.floor(F.col(value) / VALUES_PER_SLICE),
        _reached=RunningAggregate(F.sum, "count"),
        _beyond=RunningAggregate(F.sum, "count", exclusive=True, reverse=True),
    )
    total = F.col("_reached") + zero_if_null("_beyond")
    percentile_exprs = {
        name: F.min(F.when(F.col("_reached") * 100 >= total * percent, F.col(value)))
        for name, percent in percentiles.items()
    }
    return histogram.groupBy(*keys).agg(
        *alias_columns(value_count=F.sum("count"), **percentile_exprs)
    )
