"""Validation of calls against known stations, and station-to-centre lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.columns import false_if_null
from ringdesk.operators.joins import lookup
from ringdesk.processing.cleaning import incomplete_reason
from ringdesk.sources.schemas import CALL_LOG, STATION_COL


def get_known_stations(df: DataFrame, station_col: str = STATION_COL) -> DataFrame:
    """Return the distinct non-null station IDs in `df`. A station with any activity row is known."""
    return df.select(F.col(station_col).alias(STATION_COL)).dropna().distinct()


def drop_unknown_stations(calls: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Keep only the calls whose station is known or null."""
    return (
        _flag_known(calls, known_stations)
        .filter(F.col("_known") | F.isnull(STATION_COL))
        .drop("_known")
    )


def get_rejected_calls(call_log: DataFrame, known_stations: DataFrame) -> DataFrame:
    """Return the raw calls excluded from the processed table, with the first applicable `reason`."""
    reason = F.coalesce(
        incomplete_reason(), F.when(~F.col("_known"), "unknown_station")
    )
    return (
        _flag_known(call_log, known_stations)
        .select(*CALL_LOG, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def with_centre(
    df: DataFrame,
    station_directory: DataFrame,
    how: str = "inner",
    station: str = STATION_COL,
) -> DataFrame:
    """Add `centre_id` from the station directory; `how="left"` keeps unmatched rows."""
    centre_lookup = station_directory.select(
        F.col("station_id").alias(station), "centre_id"
    ).dropna()
    return lookup(df, centre_lookup, [station], how)


def _flag_known(calls: DataFrame, known_stations: DataFrame) -> DataFrame:
    flagged = lookup(
        calls, known_stations.withColumn("_known", F.lit(True)), [STATION_COL]
    )
    return flagged.withColumn("_known", false_if_null(F.col("_known")))
