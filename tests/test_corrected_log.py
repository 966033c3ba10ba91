"""Tests for the upserted call log, which is read repeatedly during a restatement."""

from __future__ import annotations

from ringdesk.processing.revisions import upsert_call_updates
from ringdesk.sources.schemas import CALL_LOG, CALL_UPDATES
from tests.support import (
    assert_rows_equal,
    make_call,
    frame,
    add_seconds,
    count_shuffled_rows,
    run_with_stage_metrics,
)


def test_reading_log_after_large_upsert_needs_no_extra_shuffle(spark, salted):
    call_rows = [make_call(f"c{n}", add_seconds(n)) for n in range(20)]
    updated_call = make_call("c0", add_seconds(500))
    updates_df = frame(spark, [(1, add_seconds(0), *updated_call)], CALL_UPDATES)
    upserted_df = upsert_call_updates(frame(spark, call_rows, CALL_LOG), updates_df)
    result, stages = run_with_stage_metrics(spark, lambda: upserted_df)
    assert_rows_equal(result, [updated_call, *call_rows[1:]])
    assert count_shuffled_rows(stages) == 0
