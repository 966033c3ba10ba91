from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from ringdesk.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    create_scratch_dir,
    get_checkpoint_dir,
)
from ringdesk.sources.store import Table
from tests.support import assert_rows_equal, at, frame

EVENTS_TABLE = Table(
    "events", {"name": "string", "time": "timestamp_ntz"}, filed_by="time"
)
FIRST = ("a", at("10:00"))
SECOND = ("b", at("2025-09-02 10:00"))
UNDATED = ("c", None)


def append(store, *rows):
    store.append(EVENTS_TABLE, frame(store.spark, rows, EVENTS_TABLE.schema))


def test_changes_are_visible_only_after_commit(store):
    append(store, FIRST)
    store.notes["progress"] = 1
    assert store.reopen().notes == {} and store.reopen().read(EVENTS_TABLE).isEmpty()
    store.commit()
    assert store.reopen().notes == {"progress": 1}
    assert_rows_equal(store.reopen().read(EVENTS_TABLE), [FIRST])


def test_partition_overwrite_preserves_other_partitions_and_snapshots(store):
    append(store, FIRST, SECOND, UNDATED)
    snapshot_df = store.read(EVENTS_TABLE)
    folders = store.folders_in_use()
    store.replace(EVENTS_TABLE, snapshot_df.limit(0), [date(2025, 9, 1)])
    assert store.days(EVENTS_TABLE) == [date(2025, 9, 2), None]
    assert store.folders_in_use() == folders[1:]
    assert_rows_equal(store.read(EVENTS_TABLE, [None]), [UNDATED])
    assert_rows_equal(snapshot_df, [FIRST, SECOND, UNDATED])


def test_conflicting_commit_is_rejected(store):
    concurrent_store = store.reopen()
    store.commit()
    with pytest.raises(FileExistsError):
        concurrent_store.commit()


def test_compaction_merges_folders_within_partition(store):
    append(store, FIRST, SECOND)
    append(store, FIRST)
    store.compact(EVENTS_TABLE)
    assert len(store.folders_in_use()) == 2
    assert_rows_equal(store.read(EVENTS_TABLE), [FIRST, FIRST, SECOND])


def test_date_filter_selects_null_dates_separately(spark):
    df = frame(spark, [FIRST, SECOND, UNDATED], EVENTS_TABLE.schema)
    assert_rows_equal(df.filter(EVENTS_TABLE.on_days([None])), [UNDATED])
    assert_rows_equal(df.filter(EVENTS_TABLE.on_days([date(2025, 9, 2)])), [SECOND])


def test_scratch_dir_is_created_under_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or get_checkpoint_dir(
        spark
    )
    assert Path(checkpoint_dir).name in Path(create_scratch_dir(spark, "test")).parts
