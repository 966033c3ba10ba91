"""Readers and writers for CSV files with a header, used to ingest logs and export the processed table."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

from ringdesk.functions.clock import TIME_FORMAT
from ringdesk.session import run_concurrently
from ringdesk.sources.files import SharedPath
from ringdesk.sources.schemas import Schema, to_ddl
from ringdesk.sources.scratch import create_scratch_dir

CSV_OPTIONS = {"header": "true", "escape": '"', "timestampNTZFormat": TIME_FORMAT}

# Writes preserve whitespace. Reads preserve line breaks and distinguish quoted empty strings from null.
LOSSLESS_OPTIONS = {
    **CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOSSLESS_READ_OPTIONS = {
    **LOSSLESS_OPTIONS,
    "multiLine": "true",
    "nullValue": "\0null\0",
}
# Higher compression levels are much slower for little further reduction in size.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def read_csv(
    spark: SparkSession, path: str, schema: Schema, *, exact: bool = False
) -> DataFrame:
    """Read CSV, mapping fields to `schema` by position; values that fail to parse become null.

    Input logs have one record per line, which lets Spark split large files and prevents an unclosed
    quote from consuming subsequent lines. Use `exact` to read `write_csv` output losslessly.
    """
    return spark.read.options(**(LOSSLESS_READ_OPTIONS if exact else CSV_OPTIONS)).csv(
        path, to_ddl(schema)
    )


def read_csv_inferred(
    spark: SparkSession, path: str, text: Collection[str] = ()
) -> DataFrame:
    """Read CSV, inferring the schema from the header and data at the cost of an extra pass.

    Columns in `text` stay strings, preserving IDs such as 007. Timestamps have no time zone.
    """
    reader = spark.read.options(**LOSSLESS_READ_OPTIONS)
    schema = StructType()
    for field in reader.csv(path, inferSchema=True).schema:
        dtype = (
            TimestampNTZType() if field.dataType == TimestampType() else field.dataType
        )
        schema.add(field.name, StringType() if field.name in text else dtype)
    return reader.csv(path, schema)


def write_csv(rows: DataFrame, path: str, *, gzip: bool = False) -> None:
    """Write a directory of part files, overwriting previous output. The readers support `gzip` output."""
    SharedPath(rows.sparkSession, path).check_replaceable()
    rows.write.options(**LOSSLESS_OPTIONS, **(GZIP_OPTIONS if gzip else {})).csv(
        path, mode="overwrite"
    )


def write_reports(output: str, **reports: DataFrame) -> None:
    """Write each DataFrame to a subdirectory of `output` named after its keyword argument."""
    spark = next(iter(reports.values())).sparkSession
    write_steps = (
        partial(write_csv, df, f"{output}/{name}") for name, df in reports.items()
    )
    run_concurrently(spark, *write_steps)


def write_csv_file(rows: DataFrame, path: str) -> None:
    """Write a single CSV file to `path`. The write runs in one task, so use it only for small extracts."""
    spark = rows.sparkSession
    staging_dir = SharedPath(spark, create_scratch_dir(spark, "single-file")) / "parts"
    write_csv(rows.repartition(1), staging_dir.location)
    (staging_dir / staging_dir.last_name("part-*")).copy_to(SharedPath(spark, path))
