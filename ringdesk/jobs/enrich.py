"""The main batch job: build the processed call table from the raw call and activity logs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.clock import DEFAULT_EPOCH_RULE, EpochRule
from ringdesk.functions.columns import alias_columns, zero_if_null
from ringdesk.operators.rows import union_by_name
from ringdesk.processing import unassigned
from ringdesk.processing.cleaning import (
    EPOCH_COLUMNS,
    clean_calls,
    count_fractional,
    incomplete_reason,
    cast_to_bigint,
    with_call_times,
)
from ringdesk.processing.enrichment import (
    with_weight_columns,
    enrich_calls,
    profile_calls,
)
from ringdesk.processing.sessions import build_sessions, get_unparseable_rows
from ringdesk.processing.stations import get_known_stations
from ringdesk.session import run_concurrently
from ringdesk.sources.csv_files import write_csv, write_csv_file, write_reports
from ringdesk.sources.schemas import (
    AGENT_ACTIVITY,
    CALL_LOG,
    DURATION_COL,
    PICKUP_TIME_COL,
    PROCESSED_CALLS,
    RING_TIME_COL,
    STATION_COL,
)
from ringdesk.sources.scratch import materialize, materialize_table
from ringdesk.sources.tables import read_log, scan_log, write_table


@dataclass(frozen=True)
class EnrichResult:
    """The output path of the processed table and the two summary reports."""

    processed_path: str
    stage_counts: DataFrame
    unassigned_summary: DataFrame


def run_enrich_job(
    spark: SparkSession,
    calls_path: str,
    activity_path: str,
    output: str,
    *,
    input_format: str = "csv",
    exact_input: bool = False,
    output_format: str = "csv",
    file_name: str | None = None,
    gzip: bool = False,
    rule: EpochRule = DEFAULT_EPOCH_RULE,
    distinct_agents: bool = False,
) -> EnrichResult:
    """Clean the calls, build the sessions, join them and write the results.

    Under `output` the job writes `processed_calls` (or the single file `file_name`) and the CSV
    reports `stage_counts`, `unassigned_summary`, `unassigned_calls`, `calls_outside_sessions` and
    `unreadable_activity`. A rerun overwrites only these outputs. An epoch column is written as
    integers if none of its raw values are fractional. Use `exact_input` for CSV logs exported by
    this library, where strings may be empty or contain line breaks. `gzip` compresses the CSV
    part files of `processed_calls`.
    """
    if file_name and output_format != "csv":
        raise ValueError("only CSV can be written as a single named file")
    if gzip and (file_name or output_format != "csv"):
        raise ValueError("only a folder of CSV part files can be gzipped")
    # The call log is scanned only twice, so materializing a parsed copy is not worth the cost.
    call_log = scan_log(spark, calls_path, CALL_LOG, input_format, exact=exact_input)
    activity = read_log(
        spark, activity_path, AGENT_ACTIVITY, input_format, exact=exact_input
    )
    sessions, known_stations, profile = run_concurrently(
        spark,
        lambda: materialize(build_sessions(activity)),
        lambda: materialize(get_known_stations(activity)),
        lambda: profile_log(call_log, rule),
    )
    fractional_counts = profile.agg(*map(F.sum, EPOCH_COLUMNS)).first()
    integer_cols = [
        name for name, count in zip(EPOCH_COLUMNS, fractional_counts) if not count
    ]
    # Calls with a null station are kept for the reports but excluded from the processed table.
    calls = clean_calls(call_log, rule, keep_null_stations=True)
    joined = enrich_calls(
        calls,
        sessions,
        known_stations,
        distinct_agents=distinct_agents,
        profile=profile,
    )
    # Recomputing the time columns is cheaper than shuffling and storing them.
    materialized = materialize_table(
        joined.drop(RING_TIME_COL, PICKUP_TIME_COL, DURATION_COL), "zstd"
    )
    enriched = with_call_times(materialized, rule).select(*PROCESSED_CALLS)
    processed = enriched.dropna(subset=STATION_COL)
    weighted_calls = with_weight_columns(enriched)
    counts, summary, calls_outside_sessions = run_concurrently(
        spark,
        lambda: materialize(
            stage_counts(profile, activity, sessions, known_stations, weighted_calls)
        ),
        lambda: materialize(unassigned.assignment_counts(weighted_calls, sessions)),
        lambda: unassigned.list_outside_sessions(enriched, sessions),
    )
    reports = {
        "stage_counts": counts,
        "unassigned_summary": summary,
        "unassigned_calls": unassigned.list_unassigned(enriched),
        "calls_outside_sessions": calls_outside_sessions,
        "unreadable_activity": get_unparseable_rows(activity),
    }

    processed_path = f"{output}/{file_name or 'processed_calls'}"
    if gzip:
        write = partial(write_csv, gzip=True)
    else:
        write = (
            write_csv_file
            if file_name
            else partial(write_table, file_format=output_format)
        )
    run_concurrently(
        spark,
        lambda: write(cast_to_bigint(processed, integer_cols), processed_path),
        lambda: write_reports(output, **reports),
    )
    return EnrichResult(processed_path, counts, summary)


def profile_log(call_log: DataFrame, rule: EpochRule = DEFAULT_EPOCH_RULE) -> DataFrame:
    """Profile the raw log, adding stage counts and fractional value counts per epoch column."""
    return profile_calls(
        with_call_times(call_log, rule),
        *alias_columns(
            calls_loaded=F.count("*"),
            calls_cleaned=F.count_if(F.isnull(incomplete_reason())),
        ),
        *(count_fractional(name).alias(name) for name in EPOCH_COLUMNS),
    )


def stage_counts(
    profile: DataFrame,
    activity: DataFrame,
    sessions: DataFrame,
    known_stations: DataFrame,
    weighted_calls: DataFrame,
) -> DataFrame:
    """Return the `row_count` after each job `stage`, using `profile_log` and the weighted calls."""
    call_counts = (
        profile.groupBy(STATION_COL)
        .agg(*(F.sum(name).alias(name) for name in ("calls_loaded", "calls_cleaned")))
        .join(known_stations.withColumn("known", F.lit(True)), STATION_COL, "left")
        .withColumn("calls_validated", F.when(F.col("known"), F.col("calls_cleaned")))
    )
    all_counts = union_by_name(
        call_counts,
        activity.agg(F.count("*").alias("activity_loaded")),
        sessions.agg(F.count("*").alias("sessions_built")),
        weighted_calls.dropna(subset=STATION_COL).agg(
            F.sum("row_count").alias("calls_enriched")
        ),
    )
    stages = [
        *("calls_loaded", "calls_cleaned", "activity_loaded", "sessions_built"),
        *("calls_validated", "calls_enriched"),
    ]
    totals = all_counts.agg(
        *(zero_if_null(F.sum(stage)).alias(stage) for stage in stages)
    )
    return totals.unpivot([], stages, "stage", "row_count")
