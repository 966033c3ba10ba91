"""A merge-on-read table whose write cost scales with the rows changed, not their partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringdesk.operators.joins import lookup
from ringdesk.operators.rows import union_by_name
from ringdesk.sources.scratch import materialize
from ringdesk.sources.store import Day, Table, TableStore

# Compact once revision rows exceed this fraction of the base table. This bounds the read overhead
# and amortizes the cost of a rewrite over many batches.
COMPACTION_RATIO = 0.2


@dataclass(frozen=True)
class MergeOnReadTable:
    """A `base` table plus appended revisions, each of which replaces all rows for its keys.

    The key column `by` must be non-null. A narrow index table maps each key to its base table
    partitions. Only rows matching the predicate `findable` are indexed, so `find` may miss others.
    """

    base: Table
    by: str
    findable: str = "true"

    @property
    def revisions(self) -> Table:
        return Table(
            f"{self.base.name}_revisions", {**self.base.schema, "revision": "bigint"}
        )

    @property
    def whereabouts(self) -> Table:
        return Table(f"{self.base.name}_days", {"hash": "bigint", "filed_on": "date"})

    def fill(self, store: TableStore, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, clearing the revisions and rebuilding the index."""
        store.replace(self.base, rows)
        store.clear(self.revisions)
        base_rows = store.read(self.base)
        index_cols = self._hash(), self.base.day().alias("filed_on")
        store.replace(
            self.whereabouts, base_rows.filter(self.findable).select(*index_cols)
        )
        store.notes[self.base.name] = {"rows": base_rows.count(), "revised": 0}

    def read(self, store: TableStore) -> DataFrame:
        """Return the current rows, with the latest revisions applied."""
        return self._overlay(store, store.read(self.base), store.read(self.revisions))

    def find(self, store: TableStore, keys: DataFrame) -> DataFrame:
        """Return the current rows whose `by` value appears in `keys`."""
        if not store.days(self.revisions) and not store.days(self.whereabouts):
            return store.read(self.base, [])
        keys = materialize(keys.select(self.by).distinct())
        sources = store.read(self.base, self._days(store, keys)), store.read(
            self.revisions
        )
        base_rows, revision_rows = (
            lookup(df, keys, [self.by], "left_semi") for df in sources
        )
        return self._overlay(store, base_rows, revision_rows)

    def revise(self, store: TableStore, rows: DataFrame) -> None:
        """Upsert `rows`, replacing all existing rows with the same `by` value."""
        stats = store.notes.get(self.base.name)
        if stats is None:
            self.fill(store, rows)
            return
        rows = materialize(rows)
        if row_count := rows.count():
            stats["revised"] += row_count
            store.append(
                self.revisions, rows.withColumn("revision", F.lit(stats["revised"]))
            )
        if stats["revised"] > COMPACTION_RATIO * stats["rows"]:
            self.fill(store, self.read(store))

    def _hash(self) -> Column:
        return F.xxhash64(self.by).alias("hash")

    def _days(self, store: TableStore, keys: DataFrame) -> list[Day]:
        if not store.days(self.whereabouts):
            return []
        partition_index = store.read(self.whereabouts)
        matches = lookup(
            partition_index, keys.select(self._hash()), ["hash"], "left_semi"
        )
        return [day for (day,) in matches.select("filed_on").distinct().collect()]

    def _overlay(
        self, store: TableStore, base_rows: DataFrame, revision_rows: DataFrame
    ) -> DataFrame:
        if not store.days(self.revisions):
            return base_rows
        latest_revisions = materialize(
            revision_rows.groupBy(self.by).agg(F.max("revision").alias("_latest"))
        )
        rows = lookup(
            union_by_name(base_rows, revision_rows), latest_revisions, [self.by]
        )
        return rows.filter(F.col("revision").eqNullSafe(F.col("_latest"))).select(
            *base_rows.columns
        )
