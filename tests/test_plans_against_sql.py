"""Tests that every deterministic built-in job matches its DuckDB reference query."""

import pytest

from racelake.plans import (
    analytics,
    analytics_sql,
    features,
    features_sql,
    graph,
    graph_sql,
    lakehouse,
    lakehouse_sql,
    streaming,
    streaming_sql,
)
from racelake.session import overriding
from tests.support import LARGE_DATA_CONF, assert_matches_sql, get_sample_archive_path

TABLE_SQL = {
    lakehouse.csv_typed_scan: lakehouse_sql.CSV_TYPED_SCAN,
    lakehouse.csv_file_check: lakehouse_sql.CSV_FILE_CHECK,
    lakehouse.silver_races: lakehouse_sql.SILVER_RACES,
    lakehouse.silver_drivers: lakehouse_sql.SILVER_DRIVERS,
    lakehouse.silver_results: lakehouse_sql.SILVER_RESULTS,
    lakehouse.silver_qualifying: lakehouse_sql.SILVER_QUALIFYING,
    lakehouse.silver_lap_times: lakehouse_sql.SILVER_LAP_TIMES,
    lakehouse.silver_pit_stops: lakehouse_sql.SILVER_PIT_STOPS,
    lakehouse.silver_publish: lakehouse_sql.SILVER_ROWS_BY_SEASON,
    lakehouse.integrity_report: lakehouse_sql.INTEGRITY_REPORT,
    lakehouse.orphan_quarantine: lakehouse_sql.ORPHANS,
    lakehouse.fact_grain_check: lakehouse_sql.REPEATED_KEYS,
    lakehouse.missing_value_report: lakehouse_sql.MISSING_VALUES,
    lakehouse.pit_summary: lakehouse_sql.PIT_SUMMARY,
    lakehouse.fact_race_result: lakehouse_sql.FACT_RACE_RESULT,
    lakehouse.dim_driver: lakehouse_sql.DIM_DRIVER,
    lakehouse.dim_constructor: lakehouse_sql.DIM_CONSTRUCTOR,
    lakehouse.dim_circuit: lakehouse_sql.DIM_CIRCUIT,
    lakehouse.gold_sql_views: lakehouse_sql.RESULTS_BY_ERA_AND_SURFACE,
}
REPORT_SQL = {
    analytics.race_winners: analytics_sql.RACE_WINNERS,
    analytics.wins_per_driver: analytics_sql.WINS_PER_DRIVER,
    analytics.top_winners: analytics_sql.TOP_WINNERS,
    analytics.ordered_preview: analytics_sql.ORDERED_PREVIEW,
    analytics.fastest_laps: analytics_sql.FASTEST_LAPS,
    analytics.fastest_lap_sql: analytics_sql.FASTEST_LAP_OF_EACH_RACE,
    analytics.fastest_laps_from_lines: analytics_sql.FASTEST_LAPS_FROM_LINES,
    analytics.fastest_lap_trends: analytics_sql.FASTEST_LAP_TRENDS,
    analytics.lap_events: analytics_sql.LAP_EVENTS,
    analytics.circuit_profitability: analytics_sql.CIRCUIT_PROFITABILITY,
    analytics.grid_to_finish: analytics_sql.GRID_TO_FINISH,
    analytics.grid_podium_rate: analytics_sql.GRID_PODIUM_RATE,
    analytics.qualifying_vs_race_pace: analytics_sql.QUALIFYING_VS_RACE_PACE,
    analytics.home_advantage: analytics_sql.HOME_ADVANTAGE,
    analytics.wet_circuit_performance: analytics_sql.WET_CIRCUIT_PERFORMANCE,
    analytics.pit_strategy_by_decade: analytics_sql.PIT_STRATEGY_BY_DECADE,
    analytics.stint_pace: analytics_sql.STINT_PACE,
    analytics.undercut_pioneers: analytics_sql.UNDERCUT_PIONEERS,
    analytics.constructor_dominance: analytics_sql.CONSTRUCTOR_DOMINANCE,
    analytics.reliability_titles: analytics_sql.RELIABILITY_TITLES,
    analytics.era_summary: analytics_sql.ERA_SUMMARY,
    analytics.analyst_sql_report: analytics_sql.ANALYST_REPORT,
}
FEATURE_SQL = {
    features.rolling_q3_rate: features_sql.ROLLING_Q3_RATE,
    features.driver_points_form: features_sql.DRIVER_POINTS_FORM,
    features.constructor_points_form: features_sql.CONSTRUCTOR_POINTS_FORM,
    features.points_reconciliation: features_sql.POINTS_RECONCILIATION,
    features.gap_to_pole: features_sql.GAP_TO_POLE,
    features.circuit_podium_rate: features_sql.CIRCUIT_PODIUM_RATE,
    features.pre_race_standing: features_sql.PRE_RACE_STANDING,
    features.q3_features: features_sql.Q3_FEATURES,
    features.podium_features: features_sql.PODIUM_FEATURES,
    features.categorical_encoding: features_sql.CATEGORICAL_ENCODING,
    features.q3_scaled_features: features_sql.Q3_SCALED_FEATURES,
}
GRAPH_SQL = {
    graph.lineage_graph: graph_sql.LINEAGE_GRAPH,
    graph.lineage_edges: graph_sql.LINEAGE_EDGES,
    graph.lineage_pagerank: graph_sql.LINEAGE_PAGERANK,
    graph.lineage_components: graph_sql.LINEAGE_COMPONENTS,
    graph.lineage_shortest_paths: graph_sql.LINEAGE_SHORTEST_PATHS,
    graph.lineage_winner_distance: graph_sql.LINEAGE_WINNER_DISTANCE,
    graph.lineage_team_path: graph_sql.LINEAGE_TEAM_PATHS,
    graph.lineage_chains: graph_sql.LINEAGE_CHAINS,
    graph.dynasty_summary: graph_sql.DYNASTY_SUMMARY,
    graph.career_graph: graph_sql.CAREER_EDGES,
    graph.career_vertices: graph_sql.CAREER_VERTICES,
    graph.career_pagerank: graph_sql.CAREER_PAGERANK,
    graph.career_triangles: graph_sql.CAREER_TRIANGLES,
    graph.shared_drivers: graph_sql.SHARED_DRIVERS,
    graph.graph_motif_search: graph_sql.HERITAGE_STORIES,
}
STREAMING_SQL = {
    streaming.live_race_dashboard: streaming_sql.RACE_BOARD,
    streaming.stream_lap_files: streaming_sql.UPLOAD_TOTALS,
    streaming.stream_late_laps: streaming_sql.LATE_LAPS,
    streaming.stream_lap_windows: streaming_sql.LAP_WINDOWS,
    streaming.stream_leaderboard: streaming_sql.LEADERBOARD,
    streaming.stream_position_changes: streaming_sql.POSITION_CHANGES,
    streaming.stream_stints: streaming_sql.STINTS,
    streaming.stream_pit_window: streaming_sql.PIT_WINDOW_ALERTS,
    streaming.stream_pit_rejoin: streaming_sql.PIT_REJOINS,
    streaming.stream_board_upsert: streaming_sql.LATEST_LAPS,
    streaming.stream_audit_log: streaming_sql.AUDIT_SUMMARY,
    streaming.stream_backlog_catchup: streaming_sql.BOARD_UPDATES,
}
SQL_BY_JOB = TABLE_SQL | REPORT_SQL | FEATURE_SQL | GRAPH_SQL | STREAMING_SQL


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_messy_archive_in_dst_time_zone(spark, messy, job):
    with overriding(spark, {"spark.sql.session.timeZone": "Europe/Lisbon"}):
        assert_matches_sql(
            job(spark, messy).drop("ingested_at"), SQL_BY_JOB[job], messy
        )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_matches_sql_on_sample_archive(spark, job):
    archive_path = get_sample_archive_path("sf0.001")
    assert_matches_sql(
        job(spark, archive_path).drop("ingested_at"), SQL_BY_JOB[job], archive_path
    )


@pytest.mark.parametrize(
    "job",
    [
        lakehouse.gold_sql_views,
        analytics.undercut_pioneers,
        features.q3_features,
        features.podium_features,
    ],
)
def test_matches_sql_with_forced_shuffle_joins(spark, job):
    archive_path = get_sample_archive_path("sf0.01")
    with overriding(spark, LARGE_DATA_CONF):
        assert_matches_sql(job(spark, archive_path), SQL_BY_JOB[job], archive_path)
