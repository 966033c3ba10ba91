"""Day-partitioned Parquet tables that persist an incremental job's state between runs.

Overwriting a partition in place loses data if the job fails mid-write, and cannot update two tables
atomically. Instead, immutable data files are written to new directories, and a small commit file
lists the directories in each day partition of each table. A run that fails before committing leaves
all tables unchanged. A store supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringdesk.functions.clock import to_epoch_day
from ringdesk.sources.files import SharedPath
from ringdesk.sources.schemas import Schema, conform_to_schema, to_ddl
from ringdesk.sources.tables import read_parquet, write_parquet

# A row's partition date; None identifies the partition for rows without a date.
Day = date | None

UNDATED = "undated"
# Spark's placeholder for a null partition value in directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A commit compacts a day partition once it exceeds this many directories.
MAX_DIRS_PER_DAY = 8
# Data spanning more days than this is rebalanced before writing, to avoid small files.
DAYS_PER_TASK = 64
COMPRESSION = "zstd"


def day_name(day: Day) -> str:
    return UNDATED if day is None else day.isoformat()


def parse_day(name: str) -> Day:
    return None if name == UNDATED else date.fromisoformat(name)


@dataclass(frozen=True)
class Table:
    """A table definition: its schema, optional unique `key` and partitioning timestamp (`filed_by`)."""

    name: str
    schema: Schema
    key: Sequence[str] = ()
    filed_by: str | Callable[[], Column] | None = None

    def day(self) -> Column:
        if self.filed_by is None:
            return F.lit(None).cast("date")
        return (
            self.filed_by() if callable(self.filed_by) else F.col(self.filed_by)
        ).cast("date")

    def days_of(self, df: DataFrame) -> list[Day]:
        """Return the distinct day partitions that `df` would be written to, in sorted order."""
        if self.filed_by is None:
            return [None]
        days = df.select(self.day()).distinct().collect()
        return sorted((day for (day,) in days), key=day_name)

    def on_days(self, days: Collection[Day]) -> Column:
        """Return a predicate that matches rows belonging to the given day partitions."""
        epoch_days = [to_epoch_day(day) for day in days if day]
        matches_day = F.unix_date(self.day()).isin(epoch_days)
        return F.when(self.day().isNull(), None in days).otherwise(matches_day)


class TableStore:
    """A snapshot of the tables in a directory as of its last commit, plus this instance's changes.

    `notes` holds job progress metadata as JSON values and is committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = root_dir
        self._root = SharedPath(spark, root_dir)
        commits_dir = self._root / "commits"
        latest_commit = commits_dir.last_name("*.json")
        state = (
            json.loads((commits_dir / latest_commit).read_text())
            if latest_commit
            else {}
        )
        self.version: int = state.get("version", 0)
        self.notes: dict = state.get("notes", {})
        self._folders: dict[str, dict[str, list[str]]] = state.get("tables", {})
        self._extended: dict[str, Table] = {}

    def reopen(self) -> TableStore:
        """Open a new instance at the latest commit, as a restarted job would."""
        return TableStore(self.spark, self.folder)

    def days(self, table: Table) -> list[Day]:
        """Return the table's non-empty day partitions in sorted order."""
        return [parse_day(name) for name in sorted(self._folders.get(table.name, {}))]

    def folders(self, table: Table, days: Iterable[Day] | None = None) -> list[str]:
        """Return the data directories for the table or the given days. Their contents are immutable."""
        dirs_by_day = self._folders.get(table.name, {})
        day_names = (
            dirs_by_day.keys()
            if days is None
            else dirs_by_day.keys() & map(day_name, days)
        )
        return [path for name in sorted(day_names) for path in dirs_by_day[name]]

    def size(self, table: Table, days: Iterable[Day] | None = None) -> int:
        """Return the size in bytes of the table or the given day partitions."""
        return sum((self._root / path).size() for path in self.folders(table, days))

    def read(self, table: Table, days: Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given days, unaffected by later changes to the store."""
        paths = [f"{self.folder}/{path}" for path in self.folders(table, days)]
        if not paths:
            return self.spark.createDataFrame([], to_ddl(table.schema)).limit(0)
        return read_parquet(self.spark, paths, table.schema)

    def append(self, table: Table, df: DataFrame, *, rebalance: bool = True) -> None:
        """Append rows to their day partitions.

        Rows are shuffled to limit the number of files per day. Without `rebalance`, each task writes
        one file per day in its input, which suits large inputs spanning up to `DAYS_PER_TASK` days.
        """
        data_dir = f"{table.name}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        target = self._root / data_dir
        output_df = conform_to_schema(df, table.schema).withColumn("day", table.day())
        write_parquet(
            output_df,
            target.location,
            "day",
            rebalance=rebalance,
            compression=COMPRESSION,
        )
        self._extended[table.name] = table
        dirs_by_day = self._folders.setdefault(table.name, {})
        for partition_dir in target.names("day=*"):
            day = partition_dir.removeprefix("day=").replace(NULL_PARTITION, UNDATED)
            dirs_by_day.setdefault(day, []).append(f"{data_dir}/{partition_dir}")

    def clear(self, table: Table, days: Iterable[Day] | None = None) -> None:
        """Logically delete the given day partitions, or all of them. Files remain for existing readers."""
        dirs_by_day = self._folders.get(table.name, {})
        for name in list(dirs_by_day) if days is None else map(day_name, days):
            dirs_by_day.pop(name, None)

    def replace(
        self, table: Table, df: DataFrame, days: Iterable[Day] | None = None
    ) -> None:
        """Clear the given day partitions, or the whole table, and then append `df`."""
        self.clear(table, days)
        self.append(table, df)

    def compact(self, table: Table, max_dirs: int = 1) -> None:
        """Compact the newest directories of each day partition that has more than `max_dirs`.

        To limit write amplification, an old directory is skipped while it is larger than all newer
        ones combined, as far as `max_dirs` allows.
        """
        paths_to_compact = []
        for dirs in self._folders.get(table.name, {}).values():
            if len(dirs) > max_dirs:
                sizes, num_retained = [(self._root / path).size() for path in dirs], 0
                while num_retained < max_dirs - 1 and sizes[num_retained] > sum(
                    sizes[num_retained + 1 :]
                ):
                    num_retained += 1
                paths_to_compact += [
                    f"{self.folder}/{path}" for path in dirs[num_retained:]
                ]
                del dirs[num_retained:]
        if paths_to_compact:
            self.append(table, read_parquet(self.spark, paths_to_compact, table.schema))

    def commit(self) -> None:
        """Compact fragmented partitions, then atomically publish all changes and `notes`."""
        for table in list(self._extended.values()):
            self.compact(table, MAX_DIRS_PER_DAY)
        state = {
            "version": self.version + 1,
            "notes": self.notes,
            "tables": self._folders,
        }
        (self._root / f"commits/{self.version + 1:012d}.json").publish_text(
            json.dumps(state)
        )
        self.version += 1

    def folders_in_use(self) -> list[str]:
        """Return the data directories still referenced. The rest are left for a retention job to delete."""
        paths = (
            path
            for dirs_by_day in self._folders.values()
            for dirs in dirs_by_day.values()
            for path in dirs
        )
        return sorted(f"{self.folder}/{path}" for path in paths)
