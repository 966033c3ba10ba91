"""Source tables in a data directory and the derived DataFrames shared by most queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ringdesk.functions.clock import DEFAULT_EPOCH_RULE, EpochRule
from ringdesk.processing import enrichment
from ringdesk.processing.cleaning import clean_calls, with_call_times
from ringdesk.processing.sessions import build_sessions
from ringdesk.processing.stations import get_known_stations, with_centre
from ringdesk.session import run_concurrently
from ringdesk.sources import schemas
from ringdesk.sources.csv_files import write_csv
from ringdesk.sources.files import SharedPath
from ringdesk.sources.scratch import materialize, create_scratch_dir
from ringdesk.sources.store import TableStore
from ringdesk.sources.tables import read_parquet
from ringdesk.streaming.runner import read_feed

TABLES = {
    "call_log": schemas.CALL_LOG,
    "agent_activity": schemas.AGENT_ACTIVITY,
    "call_updates": schemas.CALL_UPDATES,
    "late_activity": schemas.LATE_ACTIVITY,
    "call_lines": schemas.FILE_LINES,
    "activity_lines": schemas.FILE_LINES,
    "stations": schemas.STATIONS,
}


def resolve_output_dir(spark: SparkSession, store_dir: str | None) -> str:
    """Return `store_dir`, or a new temporary directory if it is not set."""
    return store_dir or create_scratch_dir(spark, "output")


def open_store(spark: SparkSession, store_dir: str | None) -> TableStore:
    """Open the table store in the directory returned by `resolve_output_dir`."""
    return TableStore(spark, resolve_output_dir(spark, store_dir))


@dataclass
class Logs:
    """Reader for a directory with a `NAME.parquet` file or folder for each of the `TABLES` used."""

    spark: SparkSession
    folder: str
    rule: EpochRule = DEFAULT_EPOCH_RULE

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name), TABLES[name])

    def export(self, name: str) -> str:
        """Write a table as gzipped CSV to a scratch directory and return its path."""
        path = f"{create_scratch_dir(self.spark, 'export')}/{name}"
        write_csv(self.table(name), path, gzip=True)
        return path

    def feed(self, name: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        if not SharedPath(self.spark, self.path(name)).exists():
            raise FileNotFoundError(self.path(name))
        # Spark can only stream a single file if the path is a glob pattern.
        return read_feed(self.spark, f"{self.folder}/{{{name}.parquet}}", TABLES[name])

    @property
    def call_log(self) -> DataFrame:
        return self.table("call_log")

    @property
    def activity(self) -> DataFrame:
        return self.table("agent_activity")

    @property
    def directory(self) -> DataFrame:
        return self.table("stations")

    @cached_property
    def timed_log(self) -> DataFrame:
        """All logged calls, including incomplete ones, with local timestamps."""
        return with_call_times(self.call_log, self.rule)

    @cached_property
    def calls(self) -> DataFrame:
        """The cleaned calls."""
        return clean_calls(self.call_log, self.rule)

    @cached_property
    def sessions(self) -> DataFrame:
        """The agent sessions, materialised on first access."""
        return materialize(build_sessions(self.activity))

    @cached_property
    def known(self) -> DataFrame:
        """The stations that appear in the activity log."""
        return get_known_stations(self.activity)

    def centre_calls(self) -> DataFrame:
        """Return cleaned calls at stations that belong to a centre, with their `centre_id`."""
        return with_centre(self.calls, self.directory)

    def processed(self) -> DataFrame:
        """Build the processed call table."""
        profile = self.profile(self.calls)
        return enrichment.enrich_calls(
            self.calls, self.sessions, self.known, profile=profile
        )

    def assigned(self) -> DataFrame:
        """Return the processed rows without the staffing count."""
        profile = self.profile(self.calls)
        return enrichment.assign_calls(self.calls, self.sessions, self.known, profile)

    def credited(self) -> DataFrame:
        """Return the `assigned` rows that are attributed to an agent."""
        return enrichment.attribute_calls_to_agents(
            self.calls, build_sessions(self.activity)
        )

    def weighed(self, *, keep_null_stations: bool = False) -> DataFrame:
        """Return one row per processed call, weighted by its row count in the processed table."""
        calls = clean_calls(
            self.call_log, self.rule, keep_null_stations=keep_null_stations
        )
        profile = self.profile(calls)
        return enrichment.compute_call_weights(
            calls, self.sessions, self.known, profile
        )

    def weighed_with_staff(self) -> DataFrame:
        """Return the weighted calls from `weighed` with the staffing count added."""
        profile = self.profile(self.calls)
        weighted_calls, staff_counts = run_concurrently(
            self.spark,
            lambda: enrichment.compute_call_weights(
                self.calls, self.sessions, self.known, profile
            ),
            lambda: enrichment.staff_by_second(
                profile, enrichment.session_count_deltas(self.sessions)
            ),
        )
        return enrichment.with_staff_on_shift(weighted_calls, staff_counts, profile)

    def profile(self, calls: DataFrame) -> DataFrame:
        """Profile `calls` while concurrently building the sessions they will be joined to."""
        profile, _ = run_concurrently(
            self.spark, lambda: enrichment.profile_calls(calls), lambda: self.sessions
        )
        return profile
