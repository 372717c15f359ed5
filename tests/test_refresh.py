"""Incremental refresh tests: the result must match a full rebuild, even after intermediate failures."""

from pathlib import Path

import pytest

from racelake.cli import main
from racelake.lakehouse import refresh
from racelake.lakehouse.bronze import publish_bronze_table
from racelake.lakehouse.build import open_lakehouse
from racelake.lakehouse.gold import publish_gold, build_star_schema
from racelake.lakehouse.refresh import RefreshScope, refresh_lakehouse
from racelake.lakehouse.silver import conform, publish_silver
from racelake.sources.parquet import publish
from tests.support import make_bronze_layer, make_records, rows

RESULT_COLUMNS = "result_id race_id driver_id constructor_id status_id"

# Late-arriving dimensions: race 4 has results and a pit stop but no races row yet, and status 2 is also missing.
INITIAL_TABLES = {
    "races": make_records("race_id season", (1, 2001), (2, 2002), (3, 2003)),
    "results": make_records(
        RESULT_COLUMNS,
        (1, 1, 1, 1, 1),
        (2, 2, 1, 1, 1),
        (3, 3, 1, 1, 2),
        (4, 4, 2, 1, 1),
        (4, 4, 2, 1, 1),
    ),
    "pit_stops": make_records("race_id driver_id stop_no", (4, 2, 1)),
    "statuses": make_records("status_id status_text", (1, "Finished")),
    "drivers": make_records("driver_id", (1,), (2,)),
    "constructors": make_records("constructor_id", (1,)),
}
INCREMENTAL_TABLES = {
    "races": make_records("race_id season", (4, 1999), (5, 2005)),
    "results": make_records(RESULT_COLUMNS, (5, 5, 3, 1, 1)),
    "pit_stops": make_records("race_id driver_id stop_no", (2, 1, 1), (77, 1, 1)),
    "statuses": make_records("status_id status_text", (2, "Engine")),
    "drivers": make_records("driver_id", (3,)),
}


@pytest.fixture
def folder(spark, tmp_path):
    publish_gold(
        publish_silver(
            make_bronze_layer(spark, **INITIAL_TABLES), f"{tmp_path}/lake/silver"
        ),
        f"{tmp_path}/lake/gold",
    )
    return f"{tmp_path}/lake"


def make_delivery(spark, **tables):
    return {table: make_bronze_layer(spark, **tables)[table] for table in tables}


def get_file_mtimes(folder):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob("*")
        if file.is_file()
    }


def read_failed_checks(spark, folder):
    return rows(spark.read.parquet(f"{folder}/checks").where("failed_rows > 0"))


def assert_matches_full_rebuild(spark, folder):
    combined_tables = {
        table: records + INCREMENTAL_TABLES.get(table, [])
        for table, records in INITIAL_TABLES.items()
    }
    expected_gold = build_star_schema(
        conform(make_bronze_layer(spark, **combined_tables))
    )
    refreshed = open_lakehouse(spark, folder)
    for table in expected_gold:
        assert rows(refreshed.gold[table].drop("ingested_at")) == rows(
            expected_gold[table].drop("ingested_at")
        )
    assert rows(refreshed.silver["pit_stops"], "race_id", "season") == [
        (2, 2002),
        (4, 1999),
        (77, None),
    ]
    assert read_failed_checks(spark, folder) == []


def test_refresh_rewrites_only_affected_seasons_and_is_idempotent(spark, folder):
    unaffected_mtimes = get_file_mtimes(
        f"{folder}/gold/fact_race_result/season=2001"
    ) | get_file_mtimes(f"{folder}/gold/dim_circuit")
    scope = refresh_lakehouse(
        spark, folder, make_delivery(spark, **INCREMENTAL_TABLES), "monday"
    )
    assert scope == RefreshScope(
        sorted(INCREMENTAL_TABLES),
        ["pit_stops", "results"],
        [None, 1999, 2002, 2003, 2005],
    )
    assert_matches_full_rebuild(spark, folder)
    refreshed_mtimes = get_file_mtimes(folder)
    assert unaffected_mtimes and unaffected_mtimes.items() <= refreshed_mtimes.items()
    assert (
        refresh_lakehouse(
            spark, folder, make_delivery(spark, **INCREMENTAL_TABLES), "monday"
        )
        == scope
    )
    assert get_file_mtimes(folder) == refreshed_mtimes


def test_delivery_is_applied_exactly_once_after_repeated_failures(
    spark, folder, monkeypatch
):
    failing_paths = [
        "/staged.json",
        "/silver/",
        "/silver/results/season=2005",
        "/applied.json",
    ]

    def move_or_fail(session, source, target, move=refresh.move):
        if failing_path in target:
            raise OSError("made-up failure")
        move(session, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "move", move_or_fail)
        for failing_path in failing_paths:
            with pytest.raises(OSError, match="made-up"):
                refresh_lakehouse(
                    spark, folder, make_delivery(spark, **INCREMENTAL_TABLES), "monday"
                )
    assert refresh_lakehouse(spark, folder, {}, "tuesday") == RefreshScope([], [], [])
    assert_matches_full_rebuild(spark, folder)


def test_refresh_command_loads_partial_csv_delivery_into_all_layers(
    spark, folder, tmp_path
):
    publish_bronze_table(
        make_bronze_layer(spark, **INITIAL_TABLES)["pit_stops"],
        f"{folder}/bronze/pit_stops",
    )
    (tmp_path / "pit_stops.csv").write_text(
        "race_id,driver_id,stop_no,lap,clock_time,duration,stop_ms\n1,1,1\n1,1,2\n"
    )
    main(
        [
            "refresh",
            str(tmp_path),
            folder,
            "--name",
            "late-stops",
            "--save",
            f"{tmp_path}/totals",
        ]
    )
    totals_df = spark.read.parquet(f"{tmp_path}/totals").where(
        "table_name = 'fact_race_result'"
    )
    assert rows(totals_df.drop("table_name")) == [
        (None, 2, 2),
        (2001, 1, 2),
        (2002, 1, 0),
        (2003, 1, 0),
    ]
    assert rows(open_lakehouse(spark, folder).bronze["pit_stops"], "race_id") == [
        (1,),
        (1,),
        (4,),
    ]
    with pytest.raises(ValueError, match="cannot name a delivery"):
        refresh_lakehouse(spark, folder, {}, "../silver")
    with pytest.raises(FileNotFoundError, match="no lakehouse"):
        refresh_lakehouse(spark, str(tmp_path), {}, "monday")
