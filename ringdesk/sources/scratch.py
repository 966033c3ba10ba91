"""Materialization of intermediate results to shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from queue import Empty, SimpleQueue
from threading import Thread
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from ringdesk.functions.columns import zero_if_null
from ringdesk.sources.files import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORD_BYTES = 8
METRICS_TIMEOUT_SECONDS = 2

_materialised_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if needed.

    It may be unset only in local mode, which falls back to a temporary directory deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = SharedPath(
            spark, f"file:{tempfile.gettempdir()}"
        ).new_temporary_folder("ringdesk")
        checkpoint_dir = temp_dir.location
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the checkpoint directory, deleted when the application exits."""
    return (
        SharedPath(spark, get_checkpoint_dir(spark))
        .new_temporary_folder(prefix)
        .location
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, truncating its lineage. Use for results that are read more than once."""
    get_checkpoint_dir(rows.sparkSession)
    return _materialise_with_size(rows, lambda observed_df: observed_df.checkpoint())


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table instead of a checkpoint.

    Prefer this to `materialize` for wide results that benefit from column pruning, and for state
    carried between loop iterations. A checkpoint retains Spark's size estimate, which every join
    multiplies until planning takes longer than execution, whereas a table reports its actual size.
    """
    spark = rows.sparkSession

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        path = f"{create_scratch_dir(spark, 'table')}/rows"
        observed_df.write.parquet(path, compression=compression)
        return spark.read.schema(rows.schema).parquet(path)

    return _materialise_with_size(rows, write_and_reload)


def get_materialised_bytes(rows: DataFrame) -> int:
    """Return the uncompressed size in bytes recorded when `rows` was materialized; 0 if it is empty."""
    return _materialised_sizes[rows]


def _materialise_with_size(
    rows: DataFrame, save_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    if rows in _materialised_sizes:
        return rows
    observation = Observation()
    metrics_queue = SimpleQueue()
    materialized_df = save_fn(rows.observe(observation, _total_bytes_expr(rows)))
    # Spark's listener bus may drop events, in which case `observation.get` would block forever.
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        metrics = metrics_queue.get(timeout=METRICS_TIMEOUT_SECONDS)
    except Empty:
        metrics = materialized_df.select(_total_bytes_expr(materialized_df)).first()
    _materialised_sizes[materialized_df] = metrics["bytes"] or 0
    return materialized_df


def _total_bytes_expr(rows: DataFrame) -> Column:
    column_sizes = (
        _value_bytes_expr(rows[i], field.dataType)
        for i, field in enumerate(rows.schema)
    )
    return F.sum(F.lit(WORD_BYTES + sum(column_sizes))).alias("bytes")


def _value_bytes_expr(value: Column, dtype: DataType) -> Column | int:
    if isinstance(dtype, StructType):
        return WORD_BYTES + sum(
            _value_bytes_expr(value[field.name], field.dataType) for field in dtype
        )
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, NumericType):
        is_32_bit = isinstance(dtype.elementType, (IntegerType, FloatType))
        return 2 * WORD_BYTES + WORD_BYTES // (1 + is_32_bit) * zero_if_null(
            F.array_size(value)
        )
    if isinstance(dtype, (ArrayType, MapType)):
        return _value_bytes_expr(F.to_json(value), StringType())
    if isinstance(dtype, (StringType, BinaryType)):
        return WORD_BYTES + zero_if_null(F.octet_length(value))
    return WORD_BYTES
