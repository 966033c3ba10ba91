"""Parsers for raw CSV files loaded as one row per line, including malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import parse_time
from ringdesk.functions.columns import alias_columns
from ringdesk.sources.schemas import AGENT_ACTIVITY, CALL_LOG, FILE_LINES, Schema
from ringdesk.sources.scratch import materialize

# Matches one field and its trailing comma; group 1 captures the value without enclosing quotes.
FIELD_PATTERN = r'\G(?:"(?=[^"]*+",))?((?<=")[^"]*+|[^,]*+)"?,'
INTEGER_PATTERN = r"\A[+-]?\d{1,18}\z"
NUMBER_PATTERN = r"\A(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z"

# Column types that can be inferred, from narrowest to widest.
INFERRED_TYPES = ("empty", "integer", "double", "timestamp", "string")


def split_lines(lines: DataFrame, schema: Schema) -> DataFrame:
    """Split data lines into string columns, mapped to `schema` by position, and add `field_count`."""
    is_data_line = (F.col("line_no") != 1) & (F.trim("line_text") != "")
    fields = F.regexp_extract_all(
        F.concat("line_text", F.lit(",")), F.lit(FIELD_PATTERN), 1
    )
    columns = {
        name: F.nullif(F.get("_fields", i), F.lit("")) for i, name in enumerate(schema)
    }
    return (
        lines.filter(is_data_line)
        .withColumn("_fields", fields)
        .select(*FILE_LINES, *alias_columns(field_count=F.size("_fields"), **columns))
    )


def parse_call_lines(lines: DataFrame) -> DataFrame:
    """Parse typed call columns; `malformed` flags an invalid number or a field count other than seven."""
    numeric_cols = [name for name, dtype in CALL_LOG.items() if dtype == "double"]
    is_malformed = F.col("field_count") != len(CALL_LOG)
    for name in numeric_cols:
        is_malformed |= F.col(name).isNotNull() & ~F.col(name).rlike(NUMBER_PATTERN)
    numeric_casts = {
        name: F.when(F.col(name).rlike(NUMBER_PATTERN), F.col(name).try_cast("double"))
        for name in numeric_cols
    }
    return split_lines(lines, CALL_LOG).withColumns(
        {**numeric_casts, "malformed": is_malformed}
    )


def parse_activity_lines(lines: DataFrame) -> DataFrame:
    """Parse activity columns and the timestamp, adding a `status` of 'ok', 'field_count' or 'bad_time'."""
    status = (
        F.when(F.col("field_count") != len(AGENT_ACTIVITY), "field_count")
        .when(F.isnull("timestamp_parsed"), "bad_time")
        .otherwise("ok")
    )
    return with_parsed_time(split_lines(lines, AGENT_ACTIVITY)).withColumn(
        "status", status
    )


def with_parsed_time(activity: DataFrame) -> DataFrame:
    """Add `timestamp_parsed` to raw activity rows; null where the timestamp cannot be parsed."""
    return activity.withColumn("timestamp_parsed", parse_time("action_timestamp"))


def infer_column_types(lines: DataFrame, schema: Schema) -> DataFrame:
    """Infer the narrowest type per file and column, and flag drift from the column's most common type."""
    value = F.col("value")

    def all_values_match(condition: Column) -> Column:
        return F.count_if(condition) == F.count(value)

    inferred_type = (
        F.when(F.count(value) == 0, "empty")
        .when(all_values_match(value.rlike(INTEGER_PATTERN)), "integer")
        .when(all_values_match(value.rlike(NUMBER_PATTERN)), "double")
        .when(all_values_match(parse_time(value).isNotNull()), "timestamp")
        .otherwise("string")
    )
    types_per_file = materialize(
        split_lines(lines, schema)
        .unpivot("file_name", list(schema), "column_name", "value")
        .groupBy("file_name", "column_name")
        .agg(*alias_columns(filled=F.count(value), file_type=inferred_type))
    )
    type_rank = F.array_position(F.lit(list(INFERRED_TYPES)), F.col("file_type"))
    sort_key = F.struct(-F.col("count"), type_rank)
    most_common_types = (
        types_per_file.filter(F.col("filled") > 0)
        .groupBy("column_name", "file_type")
        .count()
        .groupBy("column_name")
        .agg(F.min_by("file_type", sort_key).alias("usual_type"))
    )
    # Safe to broadcast: there is at most one row per schema column.
    return types_per_file.join(
        F.broadcast(most_common_types), "column_name", "left"
    ).select(
        *types_per_file.columns,
        F.coalesce("usual_type", F.lit("empty")).alias("usual_type"),
        ((F.col("filled") > 0) & (F.col("file_type") != F.col("usual_type"))).alias(
            "drifts"
        ),
    )
