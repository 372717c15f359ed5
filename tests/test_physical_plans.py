"""Tests for the physical plan properties that keep jobs fast on a cluster."""

import re

import pytest

from racelake.analytics.laps import parse_lap_lines
from racelake.lakehouse.build import open_lakehouse
from racelake.operators import joins
from racelake.plans import analytics, features, graph, lakehouse
from racelake.session import overriding
from racelake.sources.archive import read_archived
from tests.support import get_physical_plan
from tests.test_plans_against_sql import REPORT_SQL

LAZY_JOBS = [
    *(job for job in REPORT_SQL if job is not analytics.analyst_sql_report),
    lakehouse.csv_file_check,
    lakehouse.integrity_report,
    lakehouse.missing_value_report,
    lakehouse.gold_sql_views,
    features.q3_features,
    features.podium_features,
    graph.shared_drivers,
]


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_no_forced_broadcast_cross_join_or_python_worker(spark, messy, job):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Broadcast|Cartesian|Python|Pandas|Arrow",
            get_physical_plan(job(spark, messy)),
        )


def test_top_winners_uses_predicate_pushdown_and_column_pruning(spark, messy):
    plan = get_physical_plan(analytics.top_winners(spark, messy))
    assert "EqualTo(position_order,1)" in plan
    assert (
        "ReadSchema: struct<race_id:bigint,driver_id:bigint,position_order:int>" in plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("job", [analytics.fastest_laps, analytics.reliability_titles])
def test_window_group_limit_is_applied_before_shuffle(spark, messy, job):
    assert re.search(
        r"row_number\(\), \d, Partial", get_physical_plan(job(spark, messy))
    )


def test_raw_lines_are_parsed_once(spark, messy):
    assert (
        get_physical_plan(analytics.fastest_laps_from_lines(spark, messy)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_raw_line_parsing_uses_whole_stage_codegen(spark, messy):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(
            parse_lap_lines(read_archived(spark, messy, "csv_lines"))
        )
    plan_nodes = plan.split("\n\n")[0].splitlines()[1:]
    assert "lambda" not in plan and all(
        "* " in node or "Scan" in node for node in plan_nodes
    )


@pytest.mark.parametrize(
    ("per_piece", "broadcast"),
    [(1000, "-1"), (1, "10m")],
    ids=["large", "much repeated keys"],
)
def test_fact_table_is_shuffled_twice_to_join_qualifying_stops_and_standings(
    spark, messy, monkeypatch, per_piece, broadcast
):
    monkeypatch.setattr(joins, "MATCHES_PER_PIECE", per_piece)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast}):
        plan = get_physical_plan(open_lakehouse(spark, messy).gold["fact_race_result"])
    assert (
        len(re.findall(r"\) Exchange\nInput.*race_duration_ms.*status_text", plan)) == 2
    )


def test_season_filter_on_fact_table_uses_partition_pruning(spark, messy):
    plan = get_physical_plan(
        lakehouse.fact_race_result(spark, messy).where("season = 2014")
    )
    assert re.search(r"PartitionFilters: .*season#\d+ = 2014", plan)


@pytest.mark.parametrize(
    ("job", "most"), [(lakehouse.integrity_report, 12), (features.q3_features, 15)]
)
def test_shuffle_count_is_within_limit(spark, messy, job, most):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_physical_plan(job(spark, messy)).count(") Exchange") <= most


@pytest.mark.parametrize(
    ("job", "scans"), [(lakehouse.gold_sql_views, 4), (graph.shared_drivers, 2)]
)
def test_expensive_inputs_are_read_from_materialized_tables(spark, messy, job, scans):
    plan = get_physical_plan(job(spark, messy))
    assert plan.count(") Scan parquet") == scans and messy not in plan
