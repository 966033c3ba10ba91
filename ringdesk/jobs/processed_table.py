"""Backfill and refresh the processed call table, which is partitioned by pickup date."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_local_date, to_epoch_day
from ringdesk.functions.columns import false_if_null, alias_columns, zero_if_null
from ringdesk.jobs.session_table import (
    KNOWN_STATIONS,
    SESSIONS,
    apply_activity,
    get_changed_date_ranges,
    find_affected_days,
    read_sessions_for_days,
)
from ringdesk.operators.joins import build_bloom_filter, lookup, split_by_bloom_filter
from ringdesk.operators.rows import union_by_name
from ringdesk.processing.enrichment import enrich_calls_incrementally, enrich_calls
from ringdesk.session import run_concurrently
from ringdesk.sources.schemas import (
    CLEAN_CALLS,
    DURATION_COL,
    AGENT_COUNT_COL,
    PICKUP_TIME_COL,
    PROCESSED_CALLS,
    STATION_COL,
)
from ringdesk.sources.scratch import create_scratch_dir
from ringdesk.sources.store import (
    DAYS_PER_TASK,
    Day,
    Table,
    TableStore,
    day_name,
    parse_day,
)

PROCESSED = Table("processed_calls", PROCESSED_CALLS, filed_by=PICKUP_TIME_COL)
_PENDING = Table("pending_calls", CLEAN_CALLS, filed_by=PICKUP_TIME_COL)

# Up to this many batches, a full log scan per batch is cheaper than staging a copy.
MAX_LOG_SCANS = 3
DAYS_PER_BATCH = 7

# Metadata entry mapping each processed date to the count and checksum of its source calls, or to
# null while the date is awaiting reprocessing.
DAY_FINGERPRINTS_KEY = "day_marks"
# Metadata entry mapping each processed date to a digest of its files and of the stored sessions
# and stations, recorded when they were last in sync.
DAY_VERSIONS_KEY = "day_stamps"


def enrich_from_store(
    store: TableStore, calls: DataFrame, days: Sequence[Day] | None = None
) -> DataFrame:
    """Enrich cleaned calls with the stored sessions, optionally filtering to pickup `days`."""
    if days is None:
        days = PROCESSED.days_of(calls)
    else:
        calls = calls.filter(PROCESSED.on_days(days))
    return enrich_calls(
        calls, read_sessions_for_days(store, days), store.read(KNOWN_STATIONS)
    )


def backfill(
    store: TableStore,
    calls: DataFrame,
    first: date = date.min,
    last: date = date.max,
    *,
    undated: bool = True,
    days_per_step: int = DAYS_PER_BATCH,
) -> list[Day]:
    """Process and return the missing or stale pickup dates from `first` to `last`, inclusive.

    A date is up to date while the count and checksum of its calls match the stored fingerprint,
    so late or corrected calls trigger a rebuild. Dates absent from `calls` are left unchanged.

    The store must contain the sessions for the full activity log. Each batch commits its rows
    with their fingerprints, so a restart skips completed batches and retries an interrupted one.
    `undated` includes calls with a null pickup time.
    """
    if not store.version:
        raise ValueError("store the sessions before backfilling the calls")
    epoch_day = F.unix_date(PROCESSED.day())
    date_filter = F.coalesce(
        epoch_day.between(to_epoch_day(first), to_epoch_day(last)), F.lit(undated)
    )
    is_full_backfill = (first, last, undated) == (date.min, date.max, True)
    fingerprints = _day_marks(calls if is_full_backfill else calls.filter(date_filter))
    stale_days = _find_stale_days(store, fingerprints)
    _rebuild_partitions(store, calls, stale_days, fingerprints, days_per_step)
    return stale_days


def refresh(
    store: TableStore,
    calls: DataFrame,
    late_activity: DataFrame,
    *,
    days_per_step: int = DAYS_PER_BATCH,
) -> list[Day]:
    """Merge late activity, then reprocess and return the processed dates that are now stale.

    A date is stale if a session change overlaps it, if it has calls at a station first seen in
    the late activity, or if its calls have changed. The sessions are committed together with the
    list of stale dates. If the run is interrupted after that commit, the next run completes it.
    A date absent from `calls` stays stale until a run includes it.

    For dates made stale only by this late activity, just the calls at the affected stations are
    rejoined to sessions. The other rows have their staffing count updated without a shuffle.
    """
    processed_days = list_processed_days(store)
    stored_versions = store.notes.get(DAY_VERSIONS_KEY, {})
    synced_days = [
        parse_day(name)
        for name, _ in _compute_day_versions(store, processed_days).items()
        & stored_versions.items()
    ]
    (changes, new_stations), fingerprints = run_concurrently(
        store.spark,
        lambda: apply_activity(store, late_activity),
        lambda: _day_marks(calls),
    )
    patchable_days = set(synced_days).difference(_find_stale_days(store, fingerprints))
    new_station_days = PROCESSED.days_of(
        lookup(calls, new_stations, [STATION_COL], "left_semi")
    )
    for day in {
        *find_affected_days(changes, processed_days),
        *new_station_days,
    }.intersection(processed_days):
        store.notes[DAY_FINGERPRINTS_KEY][day_name(day)] = None
    store.notes.setdefault(DAY_VERSIONS_KEY, {}).update(
        _compute_day_versions(store, synced_days)
    )
    store.commit()
    stale_days = [
        day for day in _find_stale_days(store, fingerprints) if day in processed_days
    ]
    if days_to_patch := [day for day in stale_days if day in patchable_days]:
        bloom_filter = _build_affected_station_day_filter(
            changes, new_stations, days_to_patch
        )
        _patch_partitions(
            store, calls, bloom_filter, days_to_patch, fingerprints, days_per_step
        )
    _rebuild_partitions(
        store,
        calls,
        [day for day in stale_days if day not in patchable_days],
        fingerprints,
        days_per_step,
    )
    return stale_days


def drop_obsolete_partitions(store: TableStore, calls: DataFrame) -> list[Day]:
    """Drop and return the dates no longer present in `calls`, which must be the full log."""
    source_days = set(PROCESSED.days_of(calls))
    obsolete_days = [
        day for day in list_processed_days(store) if day not in source_days
    ]
    store.clear(PROCESSED, obsolete_days)
    for day in obsolete_days:
        del store.notes[DAY_FINGERPRINTS_KEY][day_name(day)]
    store.commit()
    return obsolete_days


def list_processed_days(store: TableStore) -> list[Day]:
    """Return the processed pickup dates in sorted order."""
    return [
        parse_day(name) for name in sorted(store.notes.get(DAY_FINGERPRINTS_KEY, {}))
    ]


def compute_control_totals(store: TableStore) -> DataFrame:
    """Compute counts and sums per pickup date for reconciling the table with its sources."""
    return (
        store.read(PROCESSED)
        .groupBy(PROCESSED.day().alias("pickup_date"))
        .agg(
            *alias_columns(row_count=F.count("*"), assigned_rows=F.count("agent_id")),
            F.count_distinct("call_id").alias("distinct_calls"),
            *alias_columns(
                duration_sum=zero_if_null(F.sum(DURATION_COL)),
                agents_sum=F.sum(AGENT_COUNT_COL),
            ),
        )
    )


def _iter_day_batches(
    calls: DataFrame, days: list[Day], size: int
) -> Iterator[tuple[list[Day], DataFrame]]:
    """Iterate over batches of `size` days, each paired with a superset of its calls.

    The raw log cannot be pruned by date, so long runs stage it once in a date-partitioned table.
    """
    batches = [days[start : start + size] for start in range(0, len(days), size)]
    if len(batches) <= MAX_LOG_SCANS:
        return ((batch, calls) for batch in batches)
    staging = TableStore(
        calls.sparkSession, create_scratch_dir(calls.sparkSession, "backfill")
    )
    staging.append(_PENDING, calls.filter(_PENDING.on_days(days)))
    return ((batch, staging.read(_PENDING, batch)) for batch in batches)


def _day_marks(calls: DataFrame) -> dict[Day, str]:
    """Return a fingerprint per pickup date: the call count and an order-independent checksum."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*CLEAN_CALLS, *map(F.isnull, CLEAN_CALLS)).cast("decimal(20)")
    fingerprint = F.concat_ws(":", F.count("*"), F.sum(row_hash))
    return dict(calls.groupBy(PROCESSED.day()).agg(fingerprint).collect())


def _find_stale_days(store: TableStore, fingerprints: dict[Day, str]) -> list[Day]:
    stored_fingerprints = store.notes.get(DAY_FINGERPRINTS_KEY, {})
    return sorted(
        (
            day
            for day in fingerprints
            if fingerprints[day] != stored_fingerprints.get(day_name(day))
        ),
        key=day_name,
    )


def _rebuild_partitions(
    store: TableStore,
    calls: DataFrame,
    days: list[Day],
    fingerprints: dict[Day, str],
    days_per_step: int,
) -> None:
    for batch_days, candidate_calls in _iter_day_batches(calls, days, days_per_step):
        _commit_days(
            store,
            enrich_from_store(store, candidate_calls, batch_days),
            batch_days,
            fingerprints,
        )


def _patch_partitions(
    store: TableStore,
    calls: DataFrame,
    touched: DataFrame,
    days: list[Day],
    fingerprints: dict[Day, str],
    days_per_step: int,
) -> None:
    """Rewrite partitions, reassigning agents only for station-days in the Bloom filter `touched`.

    Agent assignments must already be correct for all other rows. The same filter splits the calls
    and the stored rows, so a false positive only causes extra reprocessing.
    """
    affected_calls, _ = split_by_bloom_filter(
        calls, touched, _hash_station_day(STATION_COL, PICKUP_TIME_COL)
    )
    is_short = false_if_null(F.datediff("logout_time", "login_time") <= 1)
    for batch_days, candidate_calls in _iter_day_batches(
        affected_calls, days, days_per_step
    ):
        _, unaffected_rows = split_by_bloom_filter(
            store.read(PROCESSED, batch_days),
            touched,
            _hash_station_day(STATION_COL, PICKUP_TIME_COL),
        )
        sessions = read_sessions_for_days(store, batch_days)
        short_sessions = sessions.filter(is_short)
        login_matches, remaining_sessions = split_by_bloom_filter(
            short_sessions, touched, _hash_station_day("station_id", "login_time")
        )
        logout_matches, _ = split_by_bloom_filter(
            remaining_sessions, touched, _hash_station_day("station_id", "logout_time")
        )
        candidate_sessions = union_by_name(
            login_matches, logout_matches, sessions.filter(~is_short)
        )
        batch_calls = candidate_calls.filter(PROCESSED.on_days(batch_days))
        rows = enrich_calls_incrementally(
            unaffected_rows,
            batch_calls,
            candidate_sessions,
            sessions,
            store.read(KNOWN_STATIONS),
        )
        _commit_days(store, rows, batch_days, fingerprints)


def _build_affected_station_day_filter(
    changes: DataFrame, new_stations: DataFrame, days: list[Day]
) -> DataFrame:
    """Build a Bloom filter of the station-days in `days` whose agent assignments may change."""
    epoch_days = F.lit([day and to_epoch_day(day) for day in days]).cast("array<int>")
    first = F.unix_date("first_date")
    last = F.unix_date("last_date")
    affected_days = F.when(first == last, F.array(first)).otherwise(
        F.filter(epoch_days, lambda epoch_day: epoch_day.between(first, last))
    )
    station_days = union_by_name(
        get_changed_date_ranges(changes).select(
            F.col("station_id").alias(STATION_COL), affected_days.alias("numbers")
        ),
        new_stations.withColumn("numbers", epoch_days),
    ).select(STATION_COL, F.explode("numbers").alias("number"))
    station_dates = station_days.withColumn("date", F.date_from_unix_date("number"))
    return build_bloom_filter(station_dates, _hash_station_day(STATION_COL, "date"))


def _hash_station_day(station: str, time: str) -> Column:
    return F.xxhash64(station, to_local_date(time))


def _commit_days(
    store: TableStore, rows: DataFrame, days: list[Day], fingerprints: dict[Day, str]
) -> None:
    store.clear(PROCESSED, days)
    store.append(PROCESSED, rows, rebalance=len(days) > DAYS_PER_TASK)
    store.notes.setdefault(DAY_FINGERPRINTS_KEY, {}).update(
        {day_name(day): fingerprints[day] for day in days}
    )
    store.notes.setdefault(DAY_VERSIONS_KEY, {}).update(
        _compute_day_versions(store, days)
    )
    store.commit()


def _compute_day_versions(store: TableStore, days: Iterable[Day]) -> dict[str, str]:
    def hash_folders(*folders: str) -> str:
        return sha256(" ".join(folders).encode()).hexdigest()

    upstream_hash = hash_folders(
        *store.folders(SESSIONS), *store.folders(KNOWN_STATIONS)
    )
    return {
        day_name(day): hash_folders(upstream_hash, *store.folders(PROCESSED, [day]))
        for day in days
    }
