"""Queries for CSV ingestion and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.jobs import ingest
from ringdesk.operators.rows import union_by_name
from ringdesk.plans.logs import Logs, open_store
from ringdesk.sources.csv_files import read_csv, read_csv_inferred
from ringdesk.sources.csv_lines import infer_column_types
from ringdesk.sources.schemas import CALL_LOG, conform_to_schema, get_string_columns


def call_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the call CSV files and return both parsed and quarantined rows."""
    store = open_store(spark, store_dir)
    ingest.load_call_files(store, Logs(spark, data_dir).table("call_lines"))
    valid_df = store.read(ingest.CALLS).withColumn("malformed", F.lit(False))
    malformed_df = store.read(ingest.BAD_CALL_LINES).withColumn(
        "malformed", F.lit(True)
    )
    return union_by_name(valid_df, malformed_df).drop("line_no", "line_text")


def activity_csv_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the activity CSV files and return both parsed and quarantined rows."""
    store = open_store(spark, store_dir)
    ingest.load_activity_files(store, Logs(spark, data_dir).table("activity_lines"))
    valid_df = store.read(ingest.ACTIVITY).withColumn("status", F.lit("ok"))
    return union_by_name(valid_df, store.read(ingest.BAD_ACTIVITY_LINES)).drop(
        "line_no", "line_text"
    )


def csv_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each call file's column types and flag schema drift from the majority of files."""
    return infer_column_types(Logs(spark, data_dir).table("call_lines"), CALL_LOG)


def csv_roundtrip_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the call log as CSV and read it back with the declared schema."""
    return read_csv(
        spark, Logs(spark, data_dir).export("call_log"), CALL_LOG, exact=True
    )


def csv_roundtrip_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the call log as CSV, read it with schema inference, and cast to the declared schema."""
    export_path = Logs(spark, data_dir).export("call_log")
    return conform_to_schema(
        read_csv_inferred(spark, export_path, get_string_columns(CALL_LOG)), CALL_LOG
    )
