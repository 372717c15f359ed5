"""Tests for the Spark SQL management reporting queries: published results, physical plans and parameters."""

import re

import pytest

from racelake.analytics.circuits import wet_circuit_performance
from racelake.analytics.pit_strategy import undercut_pioneers, detect_undercuts
from racelake.analytics.questions import (
    QUERY_KEY_COLUMNS,
    build_analyst_views,
    run_query,
    publish_query_results,
)
from racelake.lakehouse.build import open_lakehouse
from racelake.lakehouse.layer import register_views
from racelake.plans.analytics_sql import REPORT_QUERIES
from racelake.session import overriding
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    get_physical_plan,
    rows,
    get_sample_archive_path,
)


@pytest.fixture
def lakehouse(spark):
    sample_lakehouse = open_lakehouse(spark, get_sample_archive_path("sf0.01"))
    register_views(build_analyst_views(sample_lakehouse))
    return sample_lakehouse


def test_published_query_results_match_reference_sql(spark, lakehouse, tmp_path):
    with overriding(spark, LARGE_DATA_CONF):
        publish_query_results(spark, str(tmp_path))
        plans = "".join(
            get_physical_plan(run_query(spark, query_name))
            for query_name in QUERY_KEY_COLUMNS
        )
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plans)
    for query_name, sql in REPORT_QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{query_name}"),
            sql,
            get_sample_archive_path("sf0.01"),
        )


def test_run_query_accepts_parameter_overrides(spark, lakehouse):
    results_df, races_df, circuits_df, stops_df = (
        lakehouse.silver[name] for name in ("results", "races", "circuits", "pit_stops")
    )
    columns = ("constructor_id", "season", "wet_entries")
    spa_df = wet_circuit_performance(results_df, races_df, circuits_df, ["spa"])
    assert rows(
        run_query(spark, "wet_circuit_performance", {"wet_circuits": ["spa"]}), *columns
    ) == rows(spa_df, *columns)
    one_lap_pioneers_df = undercut_pioneers(
        detect_undercuts(lakehouse.bronze["lap_times"], stops_df, within=1),
        results_df,
        races_df,
    )
    assert (
        rows(run_query(spark, "undercut_pioneers", {"undercut_laps": 1}))
        == rows(one_lap_pioneers_df)
        != []
    )
