"""Tests for position changes across many cars and for change log snapshots during a backfill."""

from functools import partial

from racelake.streaming import change_log
from racelake.streaming.change_log import ChangeLog
from racelake.streaming.positions import position_changes_job
from tests.support import make_df, rows
from tests.test_streaming import StreamHarness, lap


def test_cars_sharing_state_store_rows_are_tracked_independently(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path)
    job = partial(position_changes_job, car_groups=2)
    cars = range(1, 41)
    harness.deliver(*(lap(car, car, 90, position=car) for car in cars))
    harness.run(job)
    harness.deliver(
        lap(1, 1, 90, position=1), lap(2, 2, 89, position=7), lap(2, 3, 95, position=3)
    )
    expected = [(2, 3, 4), *((car, car, None) for car in cars)]
    assert rows(harness.run(job), "driver_id", "lap", "places_gained") == sorted(
        expected
    )
    assert harness.emitted(2, "driver_id", "lap") == [(2, 2), (2, 3), (2, 4)]
    assert harness.progress.stateOperators[0].numRowsTotal == 2


def test_snapshot_is_deferred_until_backfill_ends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "TRIGGERS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(change_log, "BACKFILL_ROWS_PER_TRIGGER", 2)
    log = ChangeLog(
        str(tmp_path), make_df(spark, "race_id int, value int", []), ["race_id"]
    )
    for batch_id, race_ids in enumerate([(None, 1), (2, 3), (4,), (1,), (None, 5)]):
        log.write(
            make_df(
                spark,
                "race_id int, value int",
                [(race_id, batch_id) for race_id in race_ids],
            ),
            batch_id,
        )
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["batch_id=3"]
    assert rows(log.result()) == [(None, 4), (1, 3), (2, 1), (3, 1), (4, 2), (5, 4)]
