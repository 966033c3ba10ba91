"""Helpers to union, repartition, replicate and diff rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before work that is compute-intensive for its input size.

    The explicit partition count prevents AQE from coalescing small partitions.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Large counts are split into chunks to distribute the work across tasks.
    """
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(chunk))
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(chunk))
    chunks = df.filter(F.col(count_col) > 0).withColumn(
        "_start", F.explode(chunk_starts)
    )
    return (
        repartition_by_keys(chunks, *chunks.columns)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of two DataFrames; `added` is true for rows only in `new_df`."""
    combined = union_by_name(
        old_df.withColumn("added", F.lit(False)),
        new_df.withColumn("added", F.lit(True)),
    )
    return (
        combined.groupBy(*old_df.columns)
        .agg(F.max("added").alias("added"), F.min("added").alias("_always"))
        .filter(F.col("added") == F.col("_always"))
        .drop("_always")
    )
