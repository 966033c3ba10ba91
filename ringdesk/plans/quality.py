"""Data quality reports for the call and activity logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import quality
from ringdesk.jobs.compact import write_downcast_log
from ringdesk.plans.logs import Logs, resolve_output_dir
from ringdesk.processing.cleaning import audit_epochs


def epoch_column_audit(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Audit both epoch columns and write the log with the integral ones cast to integers."""
    output_dir = resolve_output_dir(spark, store_dir)
    return write_downcast_log(Logs(spark, data_dir).call_log, output_dir)


def integral_double_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each double column in the call log can be cast losslessly to bigint."""
    call_log = Logs(spark, data_dir).call_log
    double_columns = [name for name, dtype in call_log.dtypes if dtype == "double"]
    return audit_epochs(call_log, double_columns).drop(
        "second_values", "millisecond_values"
    )


def duplicate_call_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repeated call IDs and classify them as harmless duplicates or conflicting records."""
    return quality.find_duplicate_call_ids(Logs(spark, data_dir).call_log)


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily UTC offset, in hours, of each station's logged timestamps."""
    return quality.estimate_utc_offsets(Logs(spark, data_dir).calls)


def station_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's raw calls by type of data quality error."""
    logs = Logs(spark, data_dir)
    return quality.count_station_errors(logs.call_log, logs.known)


def agent_logging_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched logins and logouts by agent and error type."""
    return quality.audit_activity_log(Logs(spark, data_dir).activity)
