"""Publish workload and agent metrics, and restate them when late data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringdesk.analytics import agents, traffic
from ringdesk.jobs import processed_table
from ringdesk.jobs.processed_table import DAYS_PER_BATCH, PROCESSED
from ringdesk.jobs.session_table import merge_activity
from ringdesk.operators.ranking import with_min_max_scaled
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.cleaning import clean_calls
from ringdesk.processing.revisions import upsert_call_updates
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Table, TableStore

METRIC_KEY_SCHEMA = {
    "report": "string",
    "period_start": "timestamp_ntz",
    "agent_id": "string",
    "measure": "string",
}
PUBLISHED = Table("published_figures", {**METRIC_KEY_SCHEMA, "value": "double"})
RESTATED = Table("restated_figures", PUBLISHED.schema)

LOAD_MEASURES = ["call_count", "erlangs"]
AGENT_MEASURES = [
    "total_calls",
    "productivity_index_norm",
    "absolute_productivity",
    "composite_score",
]
# Absolute differences up to this value are treated as floating-point rounding error.
TOLERANCE = 1e-9


def is_published(store: TableStore) -> bool:
    return store.notes.get("published", False)


def publish(
    store: TableStore,
    call_log: DataFrame,
    activity: DataFrame,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Write the processed table and its metrics. `PUBLISHED` is immutable afterwards."""
    if is_published(store):
        raise ValueError("these figures are published already; restate them instead")
    merge_activity(store, activity)
    processed_table.backfill(store, clean_calls(call_log), days_per_step=days_per_step)
    store.replace(PUBLISHED, compute_report_metrics(store.read(PROCESSED)))
    store.notes["published"] = True
    store.commit()


def restate(
    store: TableStore,
    call_log: DataFrame,
    updates: DataFrame,
    late_activity: DataFrame,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Reprocess the dates affected by late data and write the resulting metrics to `RESTATED`.

    `updates` must contain all updates to date. Rerunning with the same input rewrites no calls.
    """
    if not is_published(store):
        raise ValueError("publish the figures before restating them")
    calls = clean_calls(upsert_call_updates(call_log, updates))
    processed_table.drop_obsolete_partitions(store, calls)
    processed_table.refresh(store, calls, late_activity, days_per_step=days_per_step)
    processed_table.backfill(store, calls, days_per_step=days_per_step)
    store.replace(RESTATED, compute_report_metrics(store.read(PROCESSED)))
    store.commit()


def compute_report_metrics(processed: DataFrame) -> DataFrame:
    """Compute hourly, daily and per-agent metrics in long format, with one row per `measure`."""

    def unpivot_measures(df: DataFrame, id_col: str, measures: list[str]) -> DataFrame:
        value_cols = [F.col(name).cast("double").alias(name) for name in measures]
        return df.unpivot(["report", id_col], value_cols, "measure", "value")

    period_load = traffic.busy_periods(
        materialize(traffic.aggregate_hourly_totals(processed))
    )
    agent_scores = agents.add_agent_scores(agents.aggregate_agent_totals(processed))
    agent_scores = with_min_max_scaled(
        agent_scores, "productivity_index", "productivity_index_norm"
    )
    return union_by_name(
        unpivot_measures(
            period_load.withColumnRenamed("grain", "report"),
            "period_start",
            LOAD_MEASURES,
        ),
        unpivot_measures(
            agent_scores.withColumn("report", F.lit("agent")),
            "agent_id",
            AGENT_MEASURES,
        ),
    )


def diff_restated_metrics(store: TableStore) -> DataFrame:
    """Return the published and restated value of each metric, with its `change_kind`."""
    old_value = F.col("published_value")
    new_value = F.col("restated_value")
    change_kind = (
        F.when(F.isnull("published"), "inserted")
        .when(F.isnull("restated"), "deleted")
        .when(
            (F.abs(old_value - new_value) > TOLERANCE)
            | (old_value.isNull() != new_value.isNull()),
            "updated",
        )
        .otherwise("unchanged")
    )
    snapshots = (
        store.read(table)
        .withColumnRenamed("value", f"{name}_value")
        .withColumn(name, F.lit(True))
        for name, table in (("published", PUBLISHED), ("restated", RESTATED))
    )
    combined = union_by_name(*snapshots)
    return (
        combined.groupBy(*METRIC_KEY_SCHEMA)
        .agg(
            *(
                F.max(name).alias(name)
                for name in combined.columns
                if name not in METRIC_KEY_SCHEMA
            )
        )
        .select(
            *METRIC_KEY_SCHEMA, old_value, new_value, change_kind.alias("change_kind")
        )
    )
