"""Tests for the lakehouse pipeline, from raw CSV files through the bronze, silver and gold layers."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from racelake.cli import main
from racelake.lakehouse import build, gold
from racelake.lakehouse.bronze import ingest, build_load_report
from racelake.lakehouse.build import build_lakehouse, open_lakehouse
from racelake.lakehouse.team_history import get_teams_as_of, update_team_history
from racelake.operators import joins
from racelake.operators.joins import union_all
from racelake.plans import analytics, analytics_sql, lakehouse_sql
from racelake.sources.schemas import SOURCE_SCHEMAS, header_line
from tests.support import (
    assert_matches_sql,
    make_bronze_layer,
    largest_task_share,
    make_records,
    rows,
    run_sql,
    make_silver_layer,
)

# A CSV export with camelCase headers and some empty tables. The people in it are fictional.
CAMEL_CASE_EXPORT = {
    "circuits": 'circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,port,"Port, The",Bay,Monaco,1,2,3,\\N',
    "constructor_results": "constructorResultsId,raceId,constructorId,points,status",
    "constructor_standings": "constructorStandingsId,raceId,constructorId,points,position,positionText,wins",
    "constructors": "constructorId,constructorRef,name,nationality,url\n1,red,Red,Italian,\\N",
    "driver_standings": "driverStandingsId,raceId,driverId,points,position,positionText,wins\n1,1,1,25,1,1,1",
    "drivers": "driverId,driverRef,number,code,forename,surname,dob,nationality,url\n1,al,7,LAN,Ada,Lane,1990-01-31,,",
    "lap_times": 'raceId,driverId,lap,position,time,milliseconds\n1,1,1,1,"1:32.456",\\N\n1,1,2,1,\\N,\\N',
    "pit_stops": "raceId,driverId,stop,lap,time,duration,milliseconds",
    "qualifying": "qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3\n1,1,1,1,7,2,1:30.000,1:29.500,",
    "races": (
        "raceId,year,round,circuitId,name,date,time,url,fp1_date,fp1_time,fp2_date,fp2_time,fp3_date,fp3_time,"
        "quali_date,quali_time,sprint_date,sprint_time\n1,2020,1,1,Port Race,2020-05-24"
    ),
    "results": (
        "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,"
        "milliseconds,fastestLap,rank,fastestLapTime,fastestLapSpeed,statusId\n1,1,1,1,7,2,1,1,1,25,2,1:34:50.616"
    ),
    "seasons": "year,url\n2020,\\N",
    "sprint_results": (
        "resultId,raceId,driverId,constructorId,number,grid,position,positionText,positionOrder,points,laps,time,"
        "milliseconds,fastestLap,fastestLapTime,statusId"
    ),
    "status": "statusId,status\n1,Finished",
}


def build_source_sql(table):
    return f"SELECT {header_line(SOURCE_SCHEMAS[table])} FROM {lakehouse_sql.SOURCE_ROWS[table]}"


def csv_field(value):
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "\\N" if value is None else str(value)


def get_partition_columns(table_dir: Path):
    return {
        path.name.partition("=")[0] for path in table_dir.iterdir() if path.is_dir()
    }


@pytest.fixture(scope="module")
def built(spark, messy, tmp_path_factory):
    """Build a lakehouse from a CSV export of the messy archive; return its path and report counts by (layer, name)."""
    raw_dir = tmp_path_factory.mktemp("raw")
    lakehouse_dir = tmp_path_factory.mktemp("lakehouse")
    for table, schema in SOURCE_SCHEMAS.items():
        lines = [
            ",".join(map(csv_field, row.values()))
            for row in run_sql(build_source_sql(table), messy).to_pylist()
        ]
        (raw_dir / f"{table}.csv").write_text(
            "\n".join([header_line(schema), *lines]), encoding="utf-8"
        )
    report_df = build_lakehouse(spark, str(raw_dir), str(lakehouse_dir))
    return lakehouse_dir, {
        (layer, name): count for layer, name, count in report_df.collect()
    }


@pytest.fixture
def export(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for table, text in CAMEL_CASE_EXPORT.items():
        (raw_dir / f"{table}.csv").write_text(text)
    return raw_dir


@pytest.mark.parametrize("table", SOURCE_SCHEMAS)
def test_bronze_preserves_source_values(spark, messy, built, table):
    bronze_df = open_lakehouse(spark, str(built[0])).bronze[table]
    assert_matches_sql(
        bronze_df.drop("ingested_at", "source_file"), build_source_sql(table), messy
    )


def test_only_lap_times_rows_are_dropped_between_layers(messy, built):
    _, report = built
    assert len(report) == 36
    assert [
        table
        for table in SOURCE_SCHEMAS
        if report["silver", table] != report["bronze", table]
    ] == ["lap_times"]
    for dimension in ("driver", "constructor", "circuit"):
        assert report["gold", f"dim_{dimension}"] == report["bronze", f"{dimension}s"]
    assert report["gold", "fact_race_result"] > report["bronze", "results"]
    for check in run_sql(lakehouse_sql.INTEGRITY_REPORT, messy).to_pylist():
        assert report["check", check["check_name"]] == check["failed_rows"] > 0


def test_ingestion_timestamp_is_consistent_across_layers(spark, built):
    layers = open_lakehouse(spark, str(built[0]))
    tables = [
        *layers.bronze.values(),
        *layers.silver.values(),
        layers.gold["dim_driver"],
        layers.gold["dim_circuit"],
    ]
    timestamps = (
        union_all(table.select("ingested_at") for table in tables).distinct().collect()
    )
    assert len(timestamps) == 1 and timestamps[0].ingested_at is not None


def test_layers_have_expected_partition_columns(built):
    lakehouse_dir, _ = built
    for table in SOURCE_SCHEMAS:
        is_partitioned = table not in (
            "circuits",
            "constructors",
            "drivers",
            "statuses",
        )
        bronze_column = "season" if table in ("races", "seasons") else "race_group"
        assert get_partition_columns(lakehouse_dir / "bronze" / table) == (
            {bronze_column} if is_partitioned else set()
        )
        assert get_partition_columns(lakehouse_dir / "silver" / table) == (
            {"season"} if is_partitioned else set()
        )
    assert get_partition_columns(lakehouse_dir / "gold" / "fact_race_result") == {
        "season"
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (analytics.top_winners, analytics_sql.TOP_WINNERS),
        (analytics.grid_to_finish, analytics_sql.GRID_TO_FINISH),
        (analytics.lap_events, analytics_sql.LAP_EVENTS),
        (analytics.undercut_pioneers, analytics_sql.UNDERCUT_PIONEERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_run_on_materialized_lakehouse(spark, messy, built, job, sql):
    assert_matches_sql(job(spark, str(built[0])), sql, messy)


def test_camel_case_export_builds_idempotently_and_supports_camel_case_sql(
    spark, export, tmp_path
):
    lakehouse_dir = tmp_path / "lakehouse"
    first_report = rows(build_lakehouse(spark, str(export), str(lakehouse_dir)))
    assert {
        ("bronze", "pit_stops", 0),
        ("silver", "lap_times", 1),
        ("check", "results_without_race", 0),
    } < set(first_report)
    assert rows(
        spark.sql("SELECT race_duration_ms, best_qualifying_ms FROM fact_race_result")
    ) == [(5690616, 89500)]

    # Simulate a partial write from an interrupted run.
    (lakehouse_dir / "silver" / "results" / "season=1999").mkdir()
    (
        lakehouse_dir / "silver" / "results" / "season=1999" / "part-0.parquet"
    ).write_text("cut short")
    main(["build", str(export), str(lakehouse_dir), "--save", f"{tmp_path}/report"])
    assert rows(spark.read.parquet(f"{tmp_path}/report")) == first_report

    winners_sql = "SELECT driver_name, year FROM fact_race_result JOIN dim_driver USING (driverId) WHERE positionOrder = 1"
    main(
        [
            "sql",
            winners_sql,
            "--camel-case",
            "--data",
            str(lakehouse_dir),
            "--save",
            f"{tmp_path}/winners",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/winners")) == [("Ada Lane", 2020)]


def test_missing_input_fails_before_anything_is_written(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        ingest(spark, f"{tmp_path}/nowhere", f"{tmp_path}/bronze")
    (tmp_path / "seasons.csv").write_text("season,url")
    with pytest.raises(FileNotFoundError, match="lacks circuits.csv"):
        ingest(spark, str(tmp_path), f"{tmp_path}/bronze")
    assert not (tmp_path / "bronze").exists()


def test_load_report_counts_nulls_and_includes_empty_tables(spark):
    report = rows(
        build_load_report(make_bronze_layer(spark, seasons=[{"season": 2020}, {}]))
    )
    assert len(report) == 14
    assert {("seasons", "seasons.csv", 2, 3), ("races", "races.csv", 0, 0)} < set(
        report
    )


def test_fact_table_distributes_many_to_many_hot_key_with_default_config(spark):
    duplicate_key_rows = [(i, 1, 1, i) for i in range(2000)]
    silver = make_silver_layer(
        spark,
        results=make_records("result_id race_id driver_id laps", *duplicate_key_rows),
        qualifying=make_records(
            "qualify_id race_id driver_id qualifying_position", *duplicate_key_rows
        ),
    )
    fact_df = gold.fact_race_result(silver)
    assert fact_df.count() == 2000 * 2000
    assert largest_task_share(fact_df) < 0.35


def test_fact_table_is_unchanged_when_all_duplicate_keys_are_salted(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(joins, "MATCHES_PER_PIECE", 1)
    assert_matches_sql(
        open_lakehouse(spark, messy).gold["fact_race_result"],
        lakehouse_sql.FACT_RACE_RESULT,
        messy,
    )


def test_fact_table_keeps_duplicates_and_defaults_pit_stop_count_to_zero(spark):
    silver = make_silver_layer(
        spark,
        results=make_records(
            "result_id race_id driver_id position_order", (1, 1, 1, 18), (2, 1, 2, 19)
        ),
        qualifying=make_records(
            "race_id driver_id q1 q2",
            (1, 1, "1:30.000", "1:29.500"),
            (1, 1, None, None),
        ),
        pit_stops=make_records(
            "race_id driver_id stop_no stop_ms",
            (1, 2, 1, 20000),
            (1, 2, 2, 24000),
            (1, 2, 3, None),
        ),
    )
    columns = (
        "finish_position",
        "best_qualifying_ms",
        "pit_stop_count",
        "total_pit_stop_ms",
        "avg_pit_stop_ms",
    )
    assert rows(gold.fact_race_result(silver), *columns) == [
        (18, None, 0, None, None),
        (18, 89500, 0, None, None),
        (19, None, 3, 44000, 22000),
    ]


def test_dim_constructor_counts_distinct_races_and_has_null_era_without_races(spark):
    silver = make_silver_layer(
        spark,
        constructors=make_records("constructor_id", (1,), (2,)),
        races=make_records("race_id season", (1, 1988), (2, 1989)),
        results=make_records(
            "race_id constructor_id", (1, 1), (1, 1), (2, 1), (404, 1), (None, 1)
        ),
    )
    columns = ("first_season", "last_season", "race_count", "era_classification")
    assert rows(gold.dim_constructor(silver), *columns) == [
        (None, None, None, None),
        (1988, 1989, 3, "turbo"),
    ]


@pytest.mark.parametrize(
    ("surfaces", "expected"),
    [
        (gold.SURFACES, [("Monaco", "street")]),
        ({"USA": "oval"}, [("USA", "oval")]),
        ({}, []),
    ],
)
def test_surface_lookup_requires_exact_country_match(spark, surfaces, expected):
    silver = make_silver_layer(
        spark,
        circuits=make_records("country", ("Monaco",), ("Monaco ",), ("USA",), (None,)),
    )
    circuits = rows(gold.dim_circuit(silver, surfaces), "country", "surface_type")
    assert [
        circuit for circuit in circuits if circuit[1] != gold.UNKNOWN_SURFACE
    ] == expected


def test_team_history_scd2_load_extends_closes_and_inserts_versions_idempotently(
    spark, tmp_path
):
    def jan(day):
        return date(2020, 1, day)

    entries = [(1, 1, 7), (3, 1, 7), (5, 1, 8), (7, 1, 9), (7, 1, 7)]
    entries += [(1, 2, 7), (5, 2, 8), (1, 3, 9), (3, 4, 9), (5, 4, None)]
    silver = make_silver_layer(
        spark,
        races=[{"race_id": day, "race_date": jan(day)} for day in (1, 3, 5, 7)],
        results=make_records(
            "result_id race_id driver_id constructor_id",
            *((i, *entry) for i, entry in enumerate(entries)),
        ),
    )
    update_team_history(
        silver["results"].where("race_id = 1"), silver["races"], str(tmp_path)
    )
    for load_filter in ("race_id > 1", "true"):
        history_df = update_team_history(
            silver["results"].where(load_filter), silver["races"], str(tmp_path)
        )
        assert rows(history_df.drop("last_race_date")) == [
            (1, 1, 7, 2, jan(1), jan(4), False),
            (1, 2, 8, 1, jan(5), jan(6), False),
            (1, 3, 7, 1, jan(7), date.max, True),
            (2, 1, 7, 1, jan(1), jan(4), False),
            (2, 2, 8, 1, jan(5), date.max, True),
            (3, 1, 9, 1, jan(1), date.max, True),
            (4, 1, 9, 1, jan(3), date.max, True),
        ]
    assert rows(get_teams_as_of(history_df, jan(6)), "driver_id", "constructor_id") == [
        (1, 8),
        (2, 8),
        (3, 9),
        (4, 9),
    ]


def test_large_silver_table_is_written_with_zstd_and_no_shuffle(
    spark, export, tmp_path, monkeypatch
):
    header, *races = (export / "races.csv").read_text().splitlines()
    same_season_races = (
        f"{race_id},{races[0].partition(',')[2]}" for race_id in (1, 2)
    )
    (export / "races.csv").write_text("\n".join([header, *same_season_races]))
    header = (export / "lap_times.csv").read_text().splitlines()[0]
    laps = (
        f"{race_id},1,{lap},1,1:30.000,90000" for race_id in (1, 2) for lap in range(10)
    )
    (export / "lap_times.csv").write_text("\n".join([header, *laps]))
    monkeypatch.setattr(build, "MOST_ROWS_GATHERED", 10)
    assert ("silver", "lap_times", 20) in rows(
        build_lakehouse(spark, str(export), f"{tmp_path}/lake")
    )
    (partition_dir,) = (tmp_path / "lake" / "silver" / "lap_times").glob("season=*")
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in partition_dir.glob("*.parquet")
    ]
    assert [(group.num_rows, group.column(0).compression) for group in row_groups] == [
        (10, "ZSTD")
    ] * 2
