"""Check that agent inference does not recompute its expensive steps."""

from __future__ import annotations

from ringdesk.models import attribution
from ringdesk.plans import models
from tests.support import make_action, assert_rows_equal, at, make_call, write_tables


def test_pickups_are_joined_to_on_duty_agents_only_once(
    spark, salted, tmp_path, monkeypatch
):
    pair_count = spark.sparkContext.accumulator(0)
    original_at_work = attribution._at_work

    def count_rows(batches):
        for batch in batches:
            pair_count.add(batch.num_rows)
            yield batch

    def spy_at_work(*args):
        pairs_df = original_at_work(*args)
        return pairs_df.mapInArrow(count_rows, pairs_df.schema)

    monkeypatch.setattr(attribution, "_at_work", spy_at_work)
    night_shift = [
        make_action("A", at("22:00"), "login"),
        make_action("A", at("2025-09-02 04:30"), "logout"),
    ]
    calls = [
        make_call("soon", at("2025-09-02 04:35")),
        make_call("next night", at("2025-09-02 23:00")),
    ]
    data_dir = write_tables(tmp_path, call_log=calls, agent_activity=night_shift)
    inferred_df = models.unassigned_agent_inference(spark, data_dir)
    expected = [("soon", "A", "handover"), ("next night", "A", "habit")]
    assert_rows_equal(
        inferred_df.select("call_id", "inferred_agent_id", "evidence"), expected
    )
    assert pair_count.value == 1
