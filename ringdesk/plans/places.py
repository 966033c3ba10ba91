"""Geospatial queries on call locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringdesk.analytics import places
from ringdesk.plans.logs import Logs


def call_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls into a spatial grid with neighbourhood statistics and local peaks."""
    return places.build_hotspot_grid(Logs(spark, data_dir).call_log)


def repeat_location_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations with three or more calls within 24 hours."""
    return places.find_repeat_callers(Logs(spark, data_dir).timed_log)


def unanswered_call_retries(
    spark: SparkSession, data_dir: str, metres: float = 100, seconds: int = 600
) -> DataFrame:
    """Check whether each unanswered call was soon followed by an answered call nearby."""
    return places.find_call_retries(Logs(spark, data_dir).timed_log, metres, seconds)


def unanswered_call_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each unanswered call to the centre serving the location nearest the caller."""
    logs = Logs(spark, data_dir)
    return places.find_nearest_serving_centres(logs.timed_log, logs.centre_calls())


def incident_clusters(
    spark: SparkSession, data_dir: str, metres: float = 200, seconds: int = 300
) -> DataFrame:
    """Cluster calls into incidents by location and time, so each event is counted once."""
    return places.cluster_calls_into_incidents(
        Logs(spark, data_dir).timed_log, metres, seconds
    )


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates that account for a suspiciously large share of all calls."""
    return places.find_frequent_locations(Logs(spark, data_dir).call_log)
