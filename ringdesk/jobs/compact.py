"""Write the raw call log with epoch columns cast to integers where the cast is lossless."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringdesk.processing.cleaning import audit_epochs, cast_to_bigint
from ringdesk.sources.scratch import materialize
from ringdesk.sources.tables import write_parquet


def write_downcast_log(call_log: DataFrame, output_dir: str) -> DataFrame:
    """Write `call_log` as Parquet under `output_dir` and return the audit used to choose types."""
    audit = materialize(audit_epochs(call_log))
    integral_cols = [row.column_name for row in audit.collect() if row.is_integral]
    write_parquet(cast_to_bigint(call_log, integral_cols), f"{output_dir}/call_log")
    return audit
