"""Running aggregates and lead values that avoid sorting all rows of a key in one task.

A window partitioned by key sends all of a busy station's rows to one task. To avoid this skew, the
sort range is split into slices, such as days. Each slice is sorted independently, and the window
over the whole key processes only one or two summary rows per slice.

Input must have one row per key and ordering value. A `groupBy` guarantees this and combines
duplicates on the map side. A one-day slice then has at most 86,400 rows, regardless of log size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringdesk.functions.columns import ColumnOrName, as_column

# `distinct_values_with_next` sorts at most 2**20 values at a time, which is 8 MiB.
SLICE_BITS = 20


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` over a key's rows, up to the current row.

    `combine` is `F.sum`, `F.min` or `F.max`. `exclusive` excludes the current row, and `reverse`
    aggregates following rows instead of preceding ones. The result is null for an empty frame.
    """

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    exclusive: bool = False
    reverse: bool = False

    def frame(self, partition_cols: Sequence[str], order_col: str) -> WindowSpec:
        ordering = (
            F.desc_nulls_first(order_col)
            if self.reverse
            else F.asc_nulls_first(order_col)
        )
        frame_end = -1 if self.exclusive else Window.currentRow
        window = Window.partitionBy(*partition_cols).orderBy(ordering)
        return window.rowsBetween(Window.unboundedPreceding, frame_end)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_by: Column | None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one running aggregate column per keyword.

    `order_col` must be non-null, and `slice_by` must be non-decreasing in `order_col`. Each slice
    gets a seed row with the aggregate of the preceding slices (following, if reversed), which sorts
    first because its `order_col` is null. Without `slice_by` this uses a plain window, for keys
    known to have few rows.
    """
    if slice_by is None:
        return df.withColumns(
            {
                name: agg.combine(agg.value).over(agg.frame(keys, order_col))
                for name, agg in aggregates.items()
            }
        )
    input_cols = {name: f"_input_{name}" for name in aggregates}
    sliced = df.withColumns(
        {
            "_slice": slice_by,
            **{
                input_cols[name]: as_column(agg.value)
                for name, agg in aggregates.items()
            },
        }
    )
    # Reading the same columns in both branches lets Spark compute `df` only once.
    passthrough_cols = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(
            agg.combine(input_cols[name]).alias(input_cols[name])
            for name, agg in aggregates.items()
        ),
        *passthrough_cols,
    )
    seed_exprs, running_exprs = {}, {}
    for name, aggregate in aggregates.items():
        total = aggregate.combine(input_cols[name])
        seed_exprs[input_cols[name]] = total.over(
            replace(aggregate, exclusive=True).frame(keys, "_slice")
        )
        running_exprs[name] = total.over(aggregate.frame([*keys, "_slice"], order_col))
    return (
        sliced.unionByName(
            slice_totals.withColumns(seed_exprs), allowMissingColumns=True
        )
        .withColumns(running_exprs)
        .filter(F.col(order_col).isNotNull())
        .drop("_slice", *input_cols.values())
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_by: Column,
    **columns: ColumnOrName,
) -> DataFrame:
    """Add one column per keyword with the value from the key's next row, or null in its last row."""
    payload = F.struct(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(order_col)
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    sliced = df.withColumns({"_slice": slice_by, "_own": payload}).withColumns(
        {
            "_next": F.lead("_own").over(slice_window),
            "_first": F.row_number().over(slice_window) == 1,
        }
    )
    is_last = F.col("_next").isNull()
    last_rows = (
        sliced.filter(F.col("_first") | is_last)
        .withColumn("_beyond", F.lead("_own").over(key_window))
        .filter(is_last)
        .select(*df.columns, "_beyond.*")
    )
    return sliced.filter(~is_last).select(*df.columns, "_next.*").unionByName(last_rows)


def distinct_values_with_next(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Return each key's distinct integers in `value_col`, with the next greater one in `output_col`.

    Unlike `with_lead`, this takes raw rows and shuffles them only once. Values are collected into
    one set per slice of the value range, which caps each set at 2**`slice_bits` elements and
    deduplicates on the map side. Only each set's minimum and maximum enter the per-key window.
    """
    group_cols = [*keys, F.shiftright(value_col, slice_bits)]
    # Spark sorts rows to collect sets, and sorting by a hash is much faster than by similar strings.
    value_sets = (
        df.groupBy(F.hash(*group_cols), *group_cols)
        .agg(F.sort_array(F.collect_set(value_col)).alias("_set"))
        .filter(F.size("_set") > 0)
    )
    adjacent_pairs = F.arrays_zip("_set", F.slice("_set", 2, F.size("_set")))
    slice_pairs = (
        value_sets.select(*keys, F.inline(adjacent_pairs))
        .toDF(*keys, value_col, output_col)
        .dropna(subset=output_col)
    )
    slice_bounds = value_sets.select(
        *keys, F.array_min("_set").alias("_low"), F.array_max("_set").alias(value_col)
    )
    next_slice_min = F.lead("_low").over(Window.partitionBy(*keys).orderBy(value_col))
    return slice_pairs.unionByName(
        slice_bounds.select(*keys, value_col, next_slice_min.alias(output_col))
    )
