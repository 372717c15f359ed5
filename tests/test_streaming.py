"""Streaming job tests: per-trigger output, late data handling, and recovery after a restart or failure."""

import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from racelake.cli import main
from racelake.session import (
    SHUFFLE_PARTITIONS_KEY,
    ROCKSDB_STATE_STORE_SETTINGS,
    overriding,
)
from racelake.sources.archive import read_archived
from racelake.sources.schemas import LAP_EVENT_SCHEMA, SOURCE_SCHEMAS
from racelake.streaming import change_log, latest_laps
from racelake.streaming.audit import audit_job
from racelake.streaming.change_log import RANGE_BITS, BatchTable, ChangeLog, Scope
from racelake.streaming.dashboard import build_dashboard_job
from racelake.streaming.feed import (
    LEAD_FILE,
    read_lap_events,
    read_lap_uploads,
    read_pit_stops,
)
from racelake.streaming.job import (
    StreamingJob,
    checkpointed_writer,
    running,
    stream_settings,
)
from racelake.streaming.lateness import late_laps_job
from racelake.streaming.latest_laps import RaceDriverTable
from racelake.streaming.leaderboard import leaderboard_job
from racelake.streaming.pit_rejoin import pit_rejoin_job
from racelake.streaming.positions import position_changes_job
from racelake.streaming.replay import replay_as_received, replay_in_time_order
from racelake.streaming.stints import pit_window_job
from racelake.streaming.totals import (
    lap_windows_job,
    race_totals_job,
    upload_totals_job,
)
from tests.support import (
    make_arrow_table,
    make_df,
    rows,
    make_silver_layer,
    write_archive,
)

# START_TIME + 90 seconds is midnight, which is also the start of a 90-second window.
START_TIME = datetime(2024, 3, 9, 23, 58, 30, tzinfo=UTC)


def lap(driver_id, lap_number, offset_seconds, position=None):
    event_time = (
        None
        if offset_seconds is None
        else START_TIME + timedelta(seconds=offset_seconds)
    )
    return {
        "race_id": 1,
        "driver_id": driver_id,
        "lap": lap_number,
        "lap_position": position,
        "lap_timestamp": event_time,
    }


class StreamHarness:
    """Manages the input and output directories of a streaming job under test."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.out = f"{folder}/job"
        self.inbox.mkdir()

    def deliver(self, *laps, files=1):
        delivery_number = len(list(self.inbox.iterdir())) + 1
        delivery_dir = self.inbox / f"delivery={delivery_number}"
        delivery_dir.mkdir()
        for file_index in range(files):
            file = delivery_dir / (
                f"laps-{file_index}.parquet" if file_index else LEAD_FILE
            )
            pq.write_table(
                make_arrow_table(LAP_EVENT_SCHEMA, laps[file_index::files]), file
            )
            os.utime(file, (0, START_TIME.timestamp() + delivery_number))

    def run(self, job_factory, settings=None):
        """Build and start the job, process all available input, then stop it and return its result."""
        job = job_factory(read_lap_events(self.spark, str(self.inbox)), self.out)
        with running(self.spark, [job], settings) as (query,):
            query.processAllAvailable()
            self.progress = query.lastProgress
        return job.result()

    def emitted(self, batch_id, *columns, log="changes"):
        return rows(
            self.spark.read.parquet(f"{self.out}/{log}/batch_id={batch_id}"), *columns
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_replay_delivers_one_complete_slice_per_trigger(spark, messy, tmp_path):
    laps_df = read_archived(spark, messy, "lap_times")
    batches = []
    with replay_as_received(laps_df.repartition(5, "race_id")) as replay:
        writer = checkpointed_writer(replay.lap_events(), str(tmp_path))
        writer.foreachBatch(
            lambda batch_df, _: batches.append(
                rows(batch_df.groupBy("slice_no").count())
            )
        )
        replay.play(StreamingJob(writer, lambda: laps_df))
    assert batches == [
        [slice_count] for slice_count in rows(laps_df.groupBy("slice_no").count())
    ]


def test_backlog_replay_delivers_one_complete_slice_per_trigger_without_padding_files(
    spark, messy, tmp_path
):
    laps_df = read_archived(spark, messy, "lap_times")
    batches = []
    with replay_as_received(
        laps_df.repartition(5, expr("pmod(race_id, abs(slice_no) + 1)"))
    ) as replay:
        deliveries = replay.deliveries()
        writer = checkpointed_writer(deliveries.leads(), str(tmp_path))
        writer.foreachBatch(
            lambda lead_df, _: batches.append(
                rows(deliveries.whole(lead_df).groupBy("slice_no").count())
            )
        )
        replay.play_as_backlog(StreamingJob(writer, lambda: laps_df))
        files_by_delivery = [
            list(folder.glob("[!.]*"))
            for folder in Path(replay.inbox.removeprefix("file:")).iterdir()
        ]
        assert len(set(map(len, files_by_delivery))) > 1 and all(
            file.stat().st_size for paths in files_by_delivery for file in paths
        )
    assert batches == [
        [slice_count] for slice_count in rows(laps_df.groupBy("slice_no").count())
    ]


def test_time_ordered_replay_sizes_deliveries_by_row_count(spark, tmp_path):
    laps_df = make_df(
        spark,
        LAP_EVENT_SCHEMA,
        [lap(1, lap_number, lap_number) for lap_number in range(600)],
    )
    batches = []
    with replay_in_time_order(laps_df, rows_per_delivery=100) as replay:
        writer = checkpointed_writer(replay.lap_events(), str(tmp_path))
        replay.play(
            StreamingJob(
                writer.foreachBatch(
                    lambda batch_df, _: batches.append(rows(batch_df, "lap"))
                ),
                lambda: laps_df,
            )
        )
    assert len(batches) == 6 and max(map(len, batches)) <= 110
    assert [row for batch_rows in batches for row in batch_rows] == rows(laps_df, "lap")


def test_stream_settings_use_rocksdb_and_one_shuffle_partition_per_core(
    spark, tmp_path
):
    with overriding(spark, {SHUFFLE_PARTITIONS_KEY: "2000"}):
        settings = stream_settings(spark, str(tmp_path))
    assert settings.items() > ROCKSDB_STATE_STORE_SETTINGS.items()
    assert settings[SHUFFLE_PARTITIONS_KEY] == str(
        spark.sparkContext.defaultParallelism
    )


def test_pending_uploads_are_processed_one_file_per_trigger(spark, feed):
    header = "race_id,driver_id,lap,lap_position,lap_time,lap_ms"
    (feed.inbox / "a.csv").write_text(f"{header}\n1,1,1,1,1:30.000,\\N\n\n")
    (feed.inbox / "b.csv").write_text(f"1,1,2\n{header}\n\\N,1,3,1,,1\n")
    job = upload_totals_job(read_lap_uploads(spark, str(feed.inbox)), feed.out)
    with running(spark, [job]) as (query,):
        query.processAllAvailable()
    assert [feed.emitted(batch_id, "lap_rows") for batch_id in (0, 1)] == [
        [(1,)],
        [(2,)],
    ]
    assert rows(job.result()) == [(1, 1, 2, 1, 2, 90000)]


@pytest.mark.parametrize(
    "restarts", [True, False], ids=["one delivery per run", "all in one trigger"]
)
def test_lateness_cutoff_is_exact_and_monotonic(spark, feed, restarts):
    for delivery in (
        [lap(1, 1, None)],
        [lap(2, 1, 100), lap(3, 1, 0)],
        [lap(4, 1, 90), lap(5, 1, 89.999999), lap(6, 1, None)],
        [lap(7, 1, 85)],
    ):
        feed.deliver(*delivery)
        if restarts:
            feed.run(late_laps_job)
    report_df = feed.run(late_laps_job).selectExpr(
        "* EXCEPT (cutoff)", f"unix_seconds(cutoff) - {START_TIME.timestamp()}"
    )
    assert rows(report_df) == [
        (1, 0, 0, 1, None),
        (2, 2, 0, 0, None),
        (3, 1, 1, 1, 90),
        (4, 0, 1, 0, 90),
    ]
    assert rows(spark.read.parquet(f"{feed.out}/accepted"), "driver_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_closed_window_is_evicted_from_state_and_ignores_late_data(feed):
    feed.deliver(lap(1, 1, 80, position=3), lap(1, 1, 85), lap(1, 2, 95, position=2))
    feed.run(lap_windows_job)
    feed.deliver(lap(1, 1, 86, position=4), lap(1, 3, 200, position=1))
    feed.run(lap_windows_job)
    feed.deliver(lap(1, 1, 87, position=9))
    assert rows(feed.run(lap_windows_job), "lap_rows", "latest_position") == [
        (1, 1),
        (1, 2),
        (3, 4),
    ]
    assert feed.progress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize("listed_races", [1000, 0], ids=["live", "backfill"])
def test_leaderboard_emits_only_new_and_changed_rows(feed, monkeypatch, listed_races):
    monkeypatch.setattr(change_log, "MOST_LISTED_RACES", listed_races)
    columns = ("driver_id", "race_position", "gap_to_leader_ms")
    feed.deliver(
        lap(1, 1, 89),
        lap(2, 1, 92),
        lap(None, 1, 88),
        lap(5, 1, 88) | {"race_id": None},
    )
    feed.run(leaderboard_job)
    feed.deliver(lap(3, 1, 90.5009), lap(1, 1, 95), lap(4, 1, 81))
    assert rows(feed.run(leaderboard_job), *columns) == [
        (1, 1, 0),
        (2, 3, 3000),
        (3, 2, 1500),
    ]
    assert feed.emitted(1, *columns) == [(2, 3, 3000), (3, 2, 1500)]


def test_out_of_order_lap_updates_position_change_of_next_lap(feed):
    feed.deliver(lap(1, 2, 180, position=3), lap(1, 4, 181, position=1))
    feed.run(position_changes_job)
    feed.deliver(lap(1, 1, 175, position=5))
    assert rows(feed.run(position_changes_job), "lap", "places_gained") == [
        (1, None),
        (2, 2),
        (4, None),
    ]
    # Batch 1 was a no-data micro-batch that only advanced the watermark.
    assert feed.emitted(2, "lap", "places_gained") == [(1, None), (2, 2)]


def test_finished_race_state_is_evicted_without_data_loss_for_returning_driver(feed):
    day_seconds = 86_400
    feed.deliver(
        *(
            lap(driver_id, lap_number, 90 * lap_number, position=driver_id)
            for driver_id in (1, 2)
            for lap_number in (1, 3)
        )
    )
    feed.run(position_changes_job)
    assert feed.progress.stateOperators[0].numRowsTotal == 2
    feed.deliver(lap(9, 1, day_seconds, position=9) | {"race_id": 2})
    feed.run(position_changes_job)
    assert feed.progress.stateOperators[0].numRowsTotal == 1
    on_time = lap(1, 2, day_seconds - 10, position=5)
    too_late = lap(2, 2, day_seconds - 11, position=7)
    resent = lap(1, 3, day_seconds, 8)
    feed.deliver(on_time, too_late, resent)
    assert rows(
        feed.run(position_changes_job)
        .where("race_id = 1")
        .drop("race_id", "previous_position")
    ) == [
        *[(1, 1, 1, None), (1, 2, 5, -4), (1, 3, 1, 4)],
        *[(2, 1, 2, None), (2, 3, 2, None)],
    ]


def test_pit_stop_joins_to_laps_regardless_of_arrival_order(spark, feed, tmp_path):
    (stops_dir := tmp_path / "stops").mkdir()

    def deliver_stops_and_run(*stops):
        records = [
            {"race_id": 1, "driver_id": driver_id, "lap": lap_number, "stop_ms": ms}
            for driver_id, lap_number, ms in stops
        ]
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS["pit_stops"], records),
            stops_dir / f"{stops[0][0]}.parquet",
        )
        return feed.run(
            lambda laps_df, folder: pit_rejoin_job(
                laps_df, read_pit_stops(spark, str(stops_dir)), folder
            )
        )

    feed.deliver(
        lap(2, 4, None, position=2),
        lap(3, 4, None, position=3),
        lap(3, 6, None, position=1),
    )
    deliver_stops_and_run((1, 5, 21_000), (2, 5, None), (4, 5, 9), (4, None, 1))
    feed.deliver(
        *(
            lap(driver_id, lap_number, None, position)
            for driver_id, lap_number, position in ((1, 4, 1), (1, 6, 9), (2, 6, 4))
        )
    )
    result_df = deliver_stops_and_run((3, 5, 23_000), (3, 5, 22_000))
    assert feed.emitted(0, "driver_id", "places_lost") == [
        (1, None),
        (2, None),
        (4, None),
    ]
    assert feed.emitted(1, "driver_id", "places_lost") == [(1, 8), (2, 2), (3, -2)]
    assert rows(result_df, "driver_id", "stop_ms") == [
        (1, 21_000),
        (2, None),
        (3, 22_000),
        (4, 9),
    ]


def test_stint_alert_is_reemitted_only_when_its_laps_change(spark, feed):
    stops_df = make_silver_layer(
        spark, pit_stops=[{"race_id": 1, "driver_id": 1, "lap": 3}]
    )["pit_stops"]

    def build_alert_job(events_df, folder):
        return pit_window_job(events_df, stops_df, folder, laps=2)

    feed.deliver(*(lap(1, lap_number, None) for lap_number in (1, 2, 3, 4, 6)))
    feed.run(build_alert_job)
    feed.deliver(lap(1, 3, None), lap(1, 5, None))
    assert rows(feed.run(build_alert_job)) == [(1, 1, 0, 2, 3), (1, 1, 3, 5, 6)]
    assert feed.emitted(1) == [(1, 1, 3, 5, 6)]


def test_batch_retry_after_post_write_failure_is_idempotent(feed, monkeypatch):
    def write_then_fail(table, changes_df, batch_id, write=BatchTable.write):
        write(table, changes_df, batch_id)
        raise OSError("made-up failure")

    feed.deliver(lap(1, 1, 90))
    feed.run(leaderboard_job)
    feed.deliver(lap(2, 1, 89), lap(1, 2, 180))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "write", write_then_fail)
        feed.run(leaderboard_job)
    columns = ("lap", "driver_id", "race_position")
    assert (
        rows(feed.run(leaderboard_job), *columns)
        == feed.emitted(1, *columns)
        == [(1, 1, 2), (1, 2, 1), (2, 1, 1)]
    )


@pytest.mark.parametrize(
    "settings",
    [{}, ROCKSDB_STATE_STORE_SETTINGS],
    ids=["state in memory", "state on disk"],
)
def test_totals_resume_from_checkpoint(feed, settings):
    feed.deliver(lap(1, 1, 90), lap(1, 1, 90))
    feed.run(race_totals_job, settings)
    feed.deliver(lap(1, 2, None))
    for _ in range(2):
        assert rows(feed.run(race_totals_job, settings)) == [(1, 3, 2, 0)]


def test_job_without_input_returns_empty_result(feed):
    assert rows(feed.run(audit_job)) == []


def test_live_command_resumes_and_audits_late_laps(spark, feed, tmp_path):
    data_dir = write_archive(
        tmp_path / "data", pit_stops=[{"race_id": 1, "driver_id": 1, "lap": 2}]
    )
    feed.deliver(lap(1, 1, 90), lap(2, 1, 91), lap(3, 1, 92))
    main(["live", str(feed.inbox), feed.out, "--data", data_dir, "--catch-up"])
    feed.deliver(lap(2, 2, 180), lap(1, 2, 201), lap(4, 1, 60))
    main(
        [
            "live",
            str(feed.inbox),
            feed.out,
            "--data",
            data_dir,
            "--catch-up",
            "--save",
            f"{tmp_path}/board",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/board")) == [
        (1, 1, 2, 2, 21000, 2, True),
        (1, 2, 2, 1, 0, 2, False),
        (1, 3, 1, 3, 2000, 1, False),
    ]
    assert feed.emitted(1, "driver_id", log="board/changes") == [(1,), (2,)]
    assert rows(spark.read.parquet(f"{feed.out}/audit/rows"), "driver_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (3,),
        (4,),
    ]


def test_live_command_limits_files_per_trigger_for_backlog(spark, feed, tmp_path):
    data_dir = write_archive(tmp_path / "data")
    for delivery in (
        [lap(1, 1, 90), lap(2, 1, 91)],
        [lap(2, 2, 180)],
        [lap(1, 2, 201), lap(4, 1, 60)],
    ):
        feed.deliver(*delivery)
    command = ["live", str(feed.inbox), feed.out, "--data", data_dir, "--catch-up"]
    main([*command, "--files-per-trigger", "2", "--save", f"{tmp_path}/board"])
    assert rows(spark.read.parquet(f"{tmp_path}/board")) == [
        (1, 1, 2, 2, 21000, 2, False),
        (1, 2, 2, 1, 0, 2, False),
    ]
    assert rows(
        spark.read.parquet(f"{feed.out}/board/changes"), "batch_id", "driver_id"
    ) == [(0, 1), (0, 2), (1, 1)]


def test_live_command_processes_one_delivery_per_trigger_across_restart(
    spark, feed, tmp_path
):
    command = [
        "live",
        str(feed.inbox),
        feed.out,
        "--data",
        write_archive(tmp_path / "data"),
        "--catch-up",
    ]
    feed.deliver(lap(1, 1, 90), lap(2, 1, 91), lap(3, 1, 92), files=3)
    feed.deliver(lap(4, 1, 93))
    main([*command, "--by-delivery"])
    feed.deliver(lap(5, 1, 94), lap(6, 1, 95), files=2)
    main([*command, "--by-delivery"])
    emitted = rows(
        spark.read.parquet(f"{feed.out}/board/changes"), "batch_id", "driver_id"
    )
    assert emitted == [(0, 1), (0, 2), (0, 3), (1, 4), (2, 5), (2, 6)]


def test_earlier_lap_timestamp_emits_only_changed_dashboard_rows(spark, tmp_path):
    first_slice = [lap(1, 1, 90), lap(2, 1, 91)]
    second_slice = [lap(1, 1, 89)]
    laps = [
        event | {"slice_no": slice_no}
        for slice_no, events in ((4, first_slice), (7, second_slice))
        for event in events
    ]
    with replay_as_received(make_df(spark, LAP_EVENT_SCHEMA, laps)) as replay:
        job = build_dashboard_job(
            replay.deliveries(), make_silver_layer(spark)["pit_stops"], str(tmp_path)
        )
        replay.play_as_backlog(job)
    assert rows(job.updates(), "delivery", "driver_id", "gap_to_leader_ms") == [
        (4, 1, 0),
        (4, 2, 1000),
        (7, 2, 2000),
    ]


BOARD_SCHEMA = "race_id bigint, driver_id bigint, lap int"


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(file).num_rows for file in files if file.suffix == ".parquet"
    )


def test_upsert_writes_only_to_arrival_partitions_of_affected_races(spark, tmp_path):
    table = RaceDriverTable(str(tmp_path), make_df(spark, BOARD_SCHEMA, []))
    assert rows(table.read()) == []
    table.upsert(make_df(spark, BOARD_SCHEMA, [(2, 1, 5), (9000, 1, 5)]), 0)
    table.upsert(make_df(spark, BOARD_SCHEMA, [(1, 1, 5), (3, 1, 5), (None, 1, 5)]), 1)
    unaffected_mtimes = get_file_mtimes(tmp_path / "board" / "arrival=0")
    table.upsert(
        make_df(spark, BOARD_SCHEMA, [(1, 1, None), (1, 2, 1), (None, 1, 6)]), 2
    )
    table.upsert(make_df(spark, BOARD_SCHEMA, []), 3)
    assert rows(table.read()) == [
        (None, 1, 6),
        (1, 1, None),
        (1, 2, 1),
        (2, 1, 5),
        (3, 1, 5),
        (9000, 1, 5),
    ]
    assert get_file_mtimes(tmp_path / "board" / "arrival=0") == unaffected_mtimes
    assert rows(spark.read.parquet(f"{tmp_path}/races")) == [
        (None, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (9000, 0),
    ]


def test_upsert_write_amplification_is_at_most_2x_and_retry_is_noop(spark, tmp_path):
    rng = random.Random(1)
    table = RaceDriverTable(str(tmp_path), make_df(spark, BOARD_SCHEMA, []))
    race_ids, expected, rows_changed, rows_written = (
        rng.sample(range(1, 100_000), 27),
        {},
        0,
        0,
    )
    for batch_id in range(9):
        # Three new races with unordered IDs, late updates to earlier races, and a long-running race that keeps adding drivers.
        keys = {
            (race_id, driver_id)
            for race_id in race_ids[3 * batch_id : 3 * batch_id + 3]
            for driver_id in range(10)
        }
        keys |= {
            *rng.sample(sorted(expected), len(expected) // 10),
            *((0, driver_id) for driver_id in range(40 + 5 * batch_id)),
        }
        changes_df = make_df(spark, BOARD_SCHEMA, [(*key, batch_id) for key in keys])
        files_before = get_file_mtimes(tmp_path / "board")
        table.upsert(changes_df, batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        files_after = get_file_mtimes(tmp_path / "board")
        rows_changed = rows_changed + len(keys)
        rows_written = rows_written + count_parquet_rows(
            files_after.keys() - files_before.keys()
        )
        assert rows_written <= 2 * rows_changed and count_parquet_rows(
            files_after
        ) < 2 * len(expected)
    mtimes_before_retry = get_file_mtimes(tmp_path)
    table.upsert(changes_df, batch_id)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before_retry and rows_written > rows_changed
    )
    assert rows(table.read()) == sorted(
        (*key, batch_id) for key, batch_id in expected.items()
    )


def test_upsert_interrupted_between_partitions_completes_after_restart(
    spark, tmp_path, monkeypatch
):
    def reopen_table():
        return RaceDriverTable(str(tmp_path), make_df(spark, BOARD_SCHEMA, []))

    def move_then_fail(*args, move=latest_laps.move):
        move(*args)
        raise OSError("made-up failure")

    reopen_table().upsert(make_df(spark, BOARD_SCHEMA, [(7, 1, 1)]), 0)
    initial_mtimes = get_file_mtimes(tmp_path / "board" / "arrival=0")
    changes_df = make_df(spark, BOARD_SCHEMA, [(7, 1, 2), (3, 1, 1)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(latest_laps, "move", move_then_fail)
        reopen_table().upsert(changes_df, 1)
    reopen_table().upsert(changes_df, 1)
    reopen_table().upsert(make_df(spark, BOARD_SCHEMA, [(3, 1, 2)]), 2)
    assert rows(reopen_table().read()) == [(3, 1, 2), (7, 1, 2)]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_change_log_reads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(change_log, "TRIGGERS_PER_SNAPSHOT", 3)
    log = ChangeLog(
        str(tmp_path), make_df(spark, "race_id int, value int", []), ["race_id"]
    )
    for batch_id in range(8):
        log.write(
            make_df(spark, "race_id int, value int", [(batch_id % 5, batch_id)]),
            batch_id,
        )
    assert rows(log.current()) == [(0, 5), (1, 6), (2, 7), (3, 3), (4, 4)]
    assert rows(log.current(before=5)) == [(key, key) for key in range(5)]
    assert get_input_dirs(log.current(), tmp_path) == {
        "snapshots/batch_id=5/race_range=0",
        "changes/batch_id=6",
        "changes/batch_id=7",
    }


def get_input_dirs(df, folder):
    return {os.path.dirname(file).split(f"{folder}/")[1] for file in df.inputFiles()}


def test_change_log_io_per_batch_stays_bounded_over_long_stream(spark, tmp_path):
    def make_batch_df(batch_id):
        """Return 100 rows for a new race (ten races per range) and one row for a race updated in every batch."""
        race_id_expr = f"if(id = 100, -1L, {(batch_id // 10 << RANGE_BITS) + batch_id % 10}L) AS race_id"
        return spark.range(101, numPartitions=1).selectExpr(
            race_id_expr, "id", f"{batch_id} AS lap"
        )

    log = ChangeLog(str(tmp_path), make_batch_df(0), ["race_id", "id"])
    for batch_id in range(62):
        log.write(make_batch_df(batch_id), batch_id)
    snapshot_counts_df = (
        spark.read.parquet(f"{tmp_path}/snapshots")
        .groupBy("race_range", "batch_id")
        .count()
    )
    assert rows(snapshot_counts_df) == [
        (-1, 59, 1),
        *((race_range, race_range // 2 * 20 + 19, 1000) for race_range in range(6)),
    ]

    resumed_log = ChangeLog(str(tmp_path), make_batch_df(0), ["race_id", "id"])
    assert resumed_log.current().count() == 6201 and rows(
        resumed_log.current().where("race_id = -1"), "lap"
    ) == [(61,)]
    assert get_input_dirs(
        resumed_log.current(62, Scope.of_races(make_batch_df(25).where("race_id > 0"))),
        tmp_path,
    ) == {
        "snapshots/batch_id=39/race_range=2",
        "changes/batch_id=60",
        "changes/batch_id=61",
    }
