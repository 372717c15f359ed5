"""Tests for the shuffle behavior of leaderboard micro-batches."""

import re

from racelake.streaming import leaderboard
from racelake.streaming.change_log import ChangeLog
from tests.support import get_physical_plan, rows
from tests.test_streaming import StreamHarness, lap


def test_normal_sized_race_is_ranked_with_single_window(spark, tmp_path, monkeypatch):
    def write_spy(log, changes_df, batch_id, original_write=ChangeLog.write):
        plans.append(get_physical_plan(changes_df))
        original_write(log, changes_df, batch_id)

    harness = StreamHarness(spark, tmp_path)
    plans = []
    monkeypatch.setattr(ChangeLog, "write", write_spy)
    harness.deliver(lap(1, 1, 90), lap(2, 1, 89))
    assert rows(harness.run(leaderboard.leaderboard_job)) == [
        (1, 1, 1, 2, 1000),
        (1, 1, 2, 1, 0),
    ]
    assert [len(re.findall(r"\) Window\b", plan)) for plan in plans] == [1]


def test_skewed_race_is_ranked_in_blocks_alongside_normal_sized_race(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(leaderboard, "MOST_CROSSINGS_SORTED_TOGETHER", 2)
    harness = StreamHarness(spark, tmp_path)
    harness.deliver(lap(1, 1, 90), lap(3, 1, 92))
    harness.run(leaderboard.leaderboard_job)
    harness.deliver(lap(2, 1, 92), lap(1, 1, 93), lap(7, 1, 91) | {"race_id": 2})
    expected_changes = [(1, 1, 2, 2, 2000), (1, 1, 3, 3, 2000), (2, 1, 7, 1, 0)]
    assert rows(harness.run(leaderboard.leaderboard_job)) == [
        (1, 1, 1, 1, 0),
        *expected_changes,
    ]
    assert (
        harness.emitted(
            1, "race_id", "lap", "driver_id", "race_position", "gap_to_leader_ms"
        )
        == expected_changes
    )
