"""Clustering for staffing pools, agent segments and demand zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import seconds_between
from ringdesk.functions.columns import round_for_exact_sum, alias_columns
from ringdesk.functions.geo import has_location
from ringdesk.operators.components import connected_components
from ringdesk.operators.joins import lookup
from ringdesk.operators.kmeans import fit_centroids, nearest_centroid
from ringdesk.processing.enrichment import with_agent
from ringdesk.processing.sessions import AGENT_STATION_KEY
from ringdesk.sources.schemas import DURATION_COL, PICKUP_TIME_COL, RING_TIME_COL
from ringdesk.sources.scratch import materialize


def find_staffing_pools(sessions: DataFrame) -> DataFrame:
    """Assign each agent and station to a pool: its connected component in the login graph."""
    agent_stations = sessions.select(*AGENT_STATION_KEY).dropna().distinct()
    edges = agent_stations.select(
        F.concat(F.lit("agent:"), "agent_id"), F.concat(F.lit("station:"), "station_id")
    )
    node_parts = F.split("node", ":", 2)
    members = materialize(
        connected_components(edges).select(
            "component",
            *alias_columns(member_kind=node_parts[0], member_id=node_parts[1]),
        )
    )
    is_station = F.col("member_kind") == "station"
    pool_stats = members.groupBy("component").agg(
        F.min(F.when(is_station, F.col("member_id"))).alias("pool_id"),
        *alias_columns(
            pool_agents=F.count_if(~is_station), pool_stations=F.count_if(is_station)
        ),
    )
    return lookup(members, pool_stats, ["component"]).drop("component")


def segment_agents(processed: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each agent a `segment` using k-means on mean log handle time and mean log wait.

    Both features are standardised first so that they carry equal weight.
    """
    metrics = {
        "log_handle": F.col(DURATION_COL),
        "log_wait": seconds_between(RING_TIME_COL, PICKUP_TIME_COL),
    }
    log_means = {
        name: F.avg(round_for_exact_sum(F.log1p(seconds), 36))
        for name, seconds in metrics.items()
    }
    agents = materialize(
        with_agent(processed)
        .filter((metrics["log_handle"] >= 0) & (metrics["log_wait"] >= 0))
        .groupBy("agent_id")
        .agg(*alias_columns(calls=F.count("*"), **log_means))
    )
    feature_stats = agents.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)).alias(name) for name in metrics)
    )
    feature_stats = feature_stats.first()

    def standardise(name: str) -> Column:
        mean, stddev = (round(value or 0.0, 9) for value in feature_stats[name])
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    points = materialize(
        agents.select(
            "*",
            *alias_columns(
                fleet=F.lit(0), x=standardise("log_handle"), y=standardise("log_wait")
            ),
        )
    )
    centroids = fit_centroids(points, "fleet", k, tolerance=1e-4, seed=seed)
    segment = nearest_centroid(k).getField("index").alias("segment")
    return lookup(points, centroids, ["fleet"]).select(*agents.columns, segment)


def cluster_call_locations(calls: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return `k` centroids of call locations per `centre_id`, with each cluster's call count."""
    points = calls.filter(has_location()).select(
        "centre_id", *alias_columns(x=F.col("latitude"), y=F.col("longitude"))
    )
    total_calls = F.aggregate(
        "sizes", F.lit(0).cast("bigint"), lambda acc, size: acc + size
    )
    return (
        fit_centroids(points, "centre_id", k, seed=seed)
        .select("*", F.posexplode("centres").alias("index", "zone"))
        .select(
            "centre_id",
            (F.col("index") + 1).alias("zone_no"),
            *alias_columns(
                zone_latitude=F.col("zone.x"), zone_longitude=F.col("zone.y")
            ),
            *alias_columns(calls=F.get("sizes", "index"), centre_calls=total_calls),
        )
    )
