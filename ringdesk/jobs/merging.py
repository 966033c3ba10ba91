"""Apply row-level changes to stored tables, rewriting only the affected date partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_local_date
from ringdesk.functions.columns import alias_columns
from ringdesk.operators.joins import lookup, sparse_lookup
from ringdesk.operators.rows import union_by_name
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import DAYS_PER_TASK, Day, Table, TableStore

# Up to this size, rebalancing the rewritten partitions is cheaper than writing extra small files.
SMALL_REWRITE_BYTES = 4 * 2**20


def interval_partition_date(start: str, end: str) -> Column:
    """Return the partition date for an interval, or null if it is open-ended.

    This is the day in the interval whose ordinal has the most trailing zero bits. The partitions
    thus form an interval tree: any interval overlapping a given day, regardless of its length,
    is stored in that day's partition or in one of its few ancestors.
    """
    day_before_start = F.greatest(_day_ordinal(start), F.lit(1)) - 1
    end_day = _day_ordinal(end)
    offset_bits = F.length(F.bin(day_before_start.bitwiseXOR(end_day))) - 1
    offset_days = end_day % F.call_function("shiftleft", F.lit(1), offset_bits)
    return F.date_sub(to_local_date(end), offset_days)


def read_candidate_intervals(
    store: TableStore,
    table: Table,
    group_cols: Sequence[str],
    span: tuple[str, str],
    query_ranges: DataFrame,
) -> DataFrame:
    """Return a superset of the intervals overlapping each group's `since` to `until` ranges.

    `table` must be partitioned by `interval_partition_date`. Partitions that cannot contain an
    overlapping interval are pruned, so an isolated old row adds very little cost.
    """
    day_ranges = (
        query_ranges.groupBy(_day_ordinal("since"))
        .agg(F.max(_day_ordinal("until")))
        .collect()
    )

    def may_overlap(day: date) -> bool:
        ordinal = day.toordinal()
        radius = ordinal & -ordinal
        return any(
            ordinal - radius < last and first < ordinal + radius
            for first, last in day_ranges
        )

    # Wrap the join key in a struct for null-safe equality.
    group_key = F.struct(*group_cols).alias("_group")
    bounds = query_ranges.groupBy(group_key).agg(
        *alias_columns(_since=F.min("since"), _until=F.max("until"))
    )
    start, end = map(F.col, span)
    overlaps = (start <= F.col("_until")) & (end.isNull() | (F.col("_since") <= end))
    rows = store.read(
        table, [day for day in store.days(table) if not day or may_overlap(day)]
    )
    candidates = lookup(
        rows.select("*", group_key), bounds, ["_group"], "left_semi", where=overlaps
    )
    return candidates.drop("_group")


def apply_changes(store: TableStore, table: Table, changes: DataFrame) -> None:
    """Delete the stored rows whose key is in `changes`, then insert the changes flagged `added`.

    `changes` is read three times and should be materialized. If a row moves to another partition,
    `changes` must also contain the old row.
    """
    days = _find_overlapping_partitions(store, table, changes)
    rows = changes.filter("added")
    if days:
        rows = union_by_name(
            rows, _null_safe_anti_join(store.read(table, days), changes, table.key)
        )
    rebalance = (
        len(days) > DAYS_PER_TASK or store.size(table, days) <= SMALL_REWRITE_BYTES
    )
    store.clear(table, days)
    store.append(table, rows, rebalance=rebalance)


def append_new_rows(store: TableStore, table: Table, rows: DataFrame) -> DataFrame:
    """Append and return the distinct rows that are not already in the table.

    Duplicates always share a partition, so only the partitions present in `rows` are read.
    """
    days = _find_overlapping_partitions(store, table, rows)
    existing_rows = store.read(table, days)
    if days:
        # Hashes only prefilter existing rows before the shuffle; deduplication compares full rows.
        row_hash = F.xxhash64(*table.schema).alias("_digest")
        incoming_hashes = rows.select(row_hash).distinct()
        existing_rows = lookup(
            existing_rows.select("*", row_hash),
            incoming_hashes,
            ["_digest"],
            "left_semi",
        )
    new_rows = (
        union_by_name(rows, existing_rows.withColumn("_stored", F.lit(True)))
        .groupBy(*table.schema)
        .agg(F.count("_stored").alias("_stored"))
        .filter(F.col("_stored") == 0)
        .drop("_stored")
    )
    store.append(table, new_rows)
    return new_rows


def upsert_totals(
    store: TableStore, table: Table, deltas: DataFrame, maxima: Sequence[str] = ()
) -> None:
    """Upsert `deltas`, which may be negative, into an aggregate table of sums and `maxima`.

    Keys whose `row_count` is no longer positive are deleted.
    """
    deltas = materialize(deltas)
    days = _find_overlapping_partitions(store, table, deltas)
    value_cols = [name for name in table.schema if name not in table.key]
    totals = (
        union_by_name(store.read(table, days), deltas)
        .groupBy(*table.key)
        .agg(
            *(
                (F.max if name in maxima else F.sum)(name).alias(name)
                for name in value_cols
            )
        )
    )
    store.replace(table, totals.filter(F.col("row_count") > 0), days)


def _day_ordinal(time: str) -> Column:
    """Return the date ordinal, where 1 January of year 1 is 1."""
    return F.unix_date(to_local_date(time)) + date(1970, 1, 1).toordinal()


def _find_overlapping_partitions(
    store: TableStore, table: Table, rows: DataFrame
) -> list[Day]:
    """Return the partition dates present in both the table and `rows`."""
    stored_days = set(store.days(table))
    return (
        [day for day in table.days_of(rows) if day in stored_days]
        if stored_days
        else []
    )


def _null_safe_anti_join(
    rows: DataFrame, excluded_rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Anti join on `key`, wrapping it in a struct so that nulls compare equal."""
    join_key = F.struct(*key).alias("_key")
    excluded_keys = excluded_rows.select(join_key).distinct()
    return sparse_lookup(
        rows.select("*", join_key), excluded_keys, ["_key"], "left_anti"
    ).drop("_key")
