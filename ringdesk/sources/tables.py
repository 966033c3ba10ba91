"""Read and write plain Parquet tables, and job inputs and outputs in CSV or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.sources.csv_files import read_csv, read_csv_inferred, write_csv
from ringdesk.sources.files import SharedPath
from ringdesk.sources.schemas import (
    PROCESSED_CALLS,
    Schema,
    conform_to_schema,
    to_ddl,
    get_string_columns,
)
from ringdesk.sources.scratch import materialize_table

FORMATS = ("csv", "parquet")


def read_parquet(
    spark: SparkSession, paths: str | list[str], schema: Schema
) -> DataFrame:
    """Read Parquet with an explicit schema, which also works for a table that has no files yet."""
    return spark.read.load(paths, "parquet", to_ddl(schema))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    rebalance: bool = True,
    compression: str | None = None,
) -> None:
    """Write a Parquet table, overwriting any existing one.

    Rebalancing keeps the file count per partition low while splitting large partitions across tasks.
    """
    SharedPath(rows.sparkSession, path).check_replaceable()
    if partition_by and rebalance:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(
        path, mode="overwrite", partitionBy=partition_by, compression=compression
    )


def scan_log(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str,
    *,
    exact: bool = False,
) -> DataFrame:
    """Read a log without materializing it. CSV is parsed again on every scan."""
    if _is_csv(file_format):
        return read_csv(spark, path, schema, exact=exact)
    return read_parquet(spark, path, schema)


def read_log(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str,
    *,
    exact: bool = False,
) -> DataFrame:
    """Read a log for repeated scans. CSV is parsed once and materialized as Parquet."""
    df = scan_log(spark, path, schema, file_format, exact=exact)
    return materialize_table(df, "zstd") if _is_csv(file_format) else df


def read_processed_calls(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the processed call table, accepting any column order and integer or non-integer epochs."""
    if _is_csv(file_format):
        df = read_csv_inferred(spark, path, get_string_columns(PROCESSED_CALLS))
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(df, PROCESSED_CALLS)


def write_table(rows: DataFrame, path: str, file_format: str) -> None:
    """Write a directory of part files, overwriting any existing one."""
    (write_csv if _is_csv(file_format) else write_parquet)(rows, path)


def _is_csv(file_format: str) -> bool:
    if file_format not in FORMATS:
        raise ValueError(f"the format must be one of {FORMATS}, not {file_format!r}")
    return file_format == "csv"
