"""Reference DuckDB queries over an archive for the ``lakehouse`` jobs' expected output, excluding ``ingested_at``."""

from racelake.plans.shared_sql import (
    CSV_FIELDS,
    RESULTS_WITH_RACES,
    DRIVER_NAME,
    FINISH_POSITION,
    TIMED_LAPS,
    cast_csv_field_sql,
    era_sql,
    lap_ms,
    parse_file_sql,
    race_time_ms_sql,
)
from racelake.sources.schemas import (
    LINE_FILE_SCHEMAS,
    SOURCE_SCHEMAS,
    column_types,
    header_line,
)

# Map each source table and silver table to the archive table or subquery that provides its rows.
SOURCE_ROWS = {table: table for table in SOURCE_SCHEMAS} | {
    "driver_standings": "(FROM standings WHERE driver_id IS NOT NULL)",
    "constructor_standings": "(FROM standings WHERE driver_id IS NULL)",
    "seasons": parse_file_sql("seasons.csv"),
    "sprint_results": parse_file_sql("sprint_results.csv"),
    "constructor_results": parse_file_sql("constructor_results.csv"),
}
SILVER_ROWS = SOURCE_ROWS | {"lap_times": TIMED_LAPS}


def _seasons_sql(table: str) -> str:
    columns = column_types(SOURCE_SCHEMAS[table])
    if "season" in columns:
        return f"SELECT season FROM {SILVER_ROWS[table]}"
    if "race_id" in columns:
        return (
            f"SELECT season FROM {SILVER_ROWS[table]} LEFT JOIN races USING (race_id)"
        )
    return f"SELECT NULL::int AS season FROM {SILVER_ROWS[table]}"


def _line_status_sql(file_name: str, schema: str) -> str:
    data_types = column_types(schema).values()
    has_invalid_number = " OR ".join(
        f"(fields[{index}] <> '' AND {cast_csv_field_sql(f'fields[{index}]', data_type)} IS NULL)"
        for index, data_type in enumerate(data_types, 1)
        if data_type != "string"
    )
    return f"""
    SELECT file_name, line_id,
           CASE WHEN line_text = '' THEN 'empty'
                WHEN line_text = '{header_line(schema)}' THEN 'header'
                WHEN len(fields) < {len(data_types)} THEN 'too_few_fields'
                WHEN len(fields) > {len(data_types)} THEN 'too_many_fields'
                WHEN {has_invalid_number} THEN 'bad_number'
                ELSE 'ok' END AS verdict
    FROM (SELECT *, {CSV_FIELDS} AS fields FROM csv_lines WHERE file_name = '{file_name}')"""


def _career_spans_sql(key_column: str) -> str:
    return f"""(SELECT {key_column}, min(season) AS first_season, max(season) AS last_season,
        count(DISTINCT race_id) AS race_count FROM {RESULTS_WITH_RACES} GROUP BY ALL)"""


CSV_TYPED_SCAN = f"SELECT *, 'sprint_results.csv' AS source_file FROM {SOURCE_ROWS['sprint_results']}"

CSV_FILE_CHECK = f"""
SELECT file_name, verdict, count(*) AS line_count, min(line_id) AS first_line_id
FROM ({" UNION ALL ".join(_line_status_sql(*file_spec) for file_spec in LINE_FILE_SCHEMAS.items())})
GROUP BY ALL
"""

SILVER_RACES = "SELECT race_id, season, race_round, circuit_id, full_name AS race_name, race_date FROM races"

SILVER_DRIVERS = f"SELECT *, {DRIVER_NAME} AS driver_name FROM drivers"

SILVER_RESULTS = f"""
SELECT result_id, race_id, season, driver_id, constructor_id, car_number, grid, {FINISH_POSITION} AS finish_position,
       position_text, position_order, points, laps, race_time, race_ms, fastest_lap, fastest_lap_rank,
       fastest_lap_time, fastest_lap_speed, status_id,
       coalesce(race_ms, {race_time_ms_sql("race_time")}) AS race_duration_ms,
       {lap_ms("fastest_lap_time")} AS fastest_lap_ms,
       r.finish_position IS NULL AS finish_position_was_missing,
       race_time IS NULL AS race_time_was_missing,
       race_ms IS NULL AS race_ms_was_missing,
       fastest_lap IS NULL AS fastest_lap_was_missing,
       fastest_lap_rank IS NULL AS fastest_lap_rank_was_missing,
       fastest_lap_time IS NULL AS fastest_lap_time_was_missing,
       fastest_lap_speed IS NULL AS fastest_lap_speed_was_missing
FROM {RESULTS_WITH_RACES} r
"""

SILVER_QUALIFYING = f"""
SELECT qualify_id, race_id, season, driver_id, constructor_id, car_number, qualifying_position, q1, q2, q3,
       q1 IS NULL AS q1_was_missing, q2 IS NULL AS q2_was_missing, q3 IS NULL AS q3_was_missing,
       {lap_ms("q1")} AS q1_ms, {lap_ms("q2")} AS q2_ms, {lap_ms("q3")} AS q3_ms,
       least(q1_ms, q2_ms, q3_ms) AS best_qualifying_ms
FROM qualifying LEFT JOIN races USING (race_id)
"""

SILVER_LAP_TIMES = f"""
SELECT race_id, season, driver_id, lap, lap_position, lap_time, lap_ms, lap_time_ms,
       lap_time IS NULL AS lap_time_was_missing, lap_ms IS NULL AS lap_ms_was_missing
FROM {TIMED_LAPS} LEFT JOIN races USING (race_id)
"""

SILVER_PIT_STOPS = """
SELECT race_id, season, driver_id, stop_no, lap, clock_time, duration, stop_ms AS pit_stop_ms
FROM pit_stops LEFT JOIN races USING (race_id)
"""

SILVER_ROWS_BY_SEASON = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, season, count(*) AS row_count FROM ({_seasons_sql(table)}) GROUP BY season"
    for table in SOURCE_SCHEMAS
)

ORPHANS = """
SELECT 'results_without_race' AS check_name, result_id AS row_id, race_id, driver_id, constructor_id
FROM results ANTI JOIN races USING (race_id)
UNION ALL
SELECT 'results_without_driver', result_id, race_id, driver_id, constructor_id
FROM results ANTI JOIN drivers USING (driver_id)
UNION ALL
SELECT 'results_without_constructor', result_id, race_id, driver_id, constructor_id
FROM results ANTI JOIN constructors USING (constructor_id)
UNION ALL
SELECT 'qualifying_without_result_key', qualify_id, race_id, driver_id, constructor_id
FROM qualifying ANTI JOIN results USING (race_id, driver_id)
"""

INTEGRITY_REPORT = f"""
SELECT check_name, count(row_id) AS failed_rows
FROM (VALUES ('results_without_race'), ('results_without_driver'), ('results_without_constructor'),
             ('qualifying_without_result_key')) checks(check_name)
LEFT JOIN ({ORPHANS}) USING (check_name)
GROUP BY ALL
"""

REPEATED_KEYS = """
SELECT table_name, race_id, member_id, count(*) AS row_count, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM (SELECT 'results' AS table_name, race_id, driver_id AS member_id, result_id AS row_id FROM results
      UNION ALL SELECT 'qualifying', race_id, driver_id, qualify_id FROM qualifying
      UNION ALL SELECT 'driver_standings', race_id, driver_id, standing_id FROM standings
      UNION ALL SELECT 'constructor_standings', race_id, constructor_id, standing_id FROM standings)
WHERE race_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

_RAW_AND_CLEANED = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, race_id,
        {column} IS NULL AS raw_is_null, ({cleaned_expr}) IS NULL AS cleaned_is_null FROM {table}"""
    for table, column, cleaned_expr in (
        ("results", "finish_position", FINISH_POSITION),
        ("results", "race_ms", f"coalesce(race_ms, {race_time_ms_sql('race_time')})"),
        ("results", "fastest_lap_time", lap_ms("fastest_lap_time")),
        ("qualifying", "q1", lap_ms("q1")),
        ("qualifying", "q2", lap_ms("q2")),
        ("qualifying", "q3", lap_ms("q3")),
        ("lap_times", "lap_ms", f"coalesce(lap_ms, {lap_ms('lap_time')})"),
    )
)

MISSING_VALUES = f"""
SELECT table_name, column_name, season, count(*) AS row_count,
       count(*) FILTER (raw_is_null) AS missing_before, count(*) FILTER (cleaned_is_null) AS missing_after
FROM ({_RAW_AND_CLEANED}) LEFT JOIN races USING (race_id)
GROUP BY ALL
"""

PIT_SUMMARY = """
SELECT race_id, driver_id, count(stop_no) AS pit_stop_count,
       sum(stop_ms)::bigint AS total_pit_stop_ms, avg(stop_ms) AS avg_pit_stop_ms
FROM pit_stops GROUP BY ALL
"""

FACT_RACE_RESULT = f"""
SELECT r.race_id, r.season, race_round, races.full_name AS race_name, race_date, circuit_id,
       r.driver_id, r.constructor_id, grid, finish_position, position_order, r.points, laps, race_duration_ms,
       fastest_lap, fastest_lap_ms, fastest_lap_speed, r.status_id, status_text,
       qualifying_position, q1_ms, q2_ms, q3_ms, best_qualifying_ms,
       d.points AS driver_championship_points, d.standing_position AS driver_championship_position,
       d.wins AS driver_wins_to_date,
       c.points AS constructor_championship_points, c.standing_position AS constructor_championship_position,
       c.wins AS constructor_wins_to_date,
       coalesce(pit_stop_count, 0) AS pit_stop_count, total_pit_stop_ms, avg_pit_stop_ms,
       finish_position_was_missing, race_time_was_missing, race_ms_was_missing
FROM ({SILVER_RESULTS}) r
LEFT JOIN races ON races.race_id = r.race_id
LEFT JOIN statuses ON statuses.status_id = r.status_id
LEFT JOIN ({SILVER_QUALIFYING}) q ON q.race_id = r.race_id AND q.driver_id = r.driver_id
LEFT JOIN standings d ON d.race_id = r.race_id AND d.driver_id = r.driver_id
LEFT JOIN standings c ON c.race_id = r.race_id AND c.constructor_id = r.constructor_id
LEFT JOIN ({PIT_SUMMARY}) p ON p.race_id = r.race_id AND p.driver_id = r.driver_id
"""

DIM_DRIVER = f"""
SELECT driver_id, driver_ref, {DRIVER_NAME} AS driver_name, car_number, code, dob, nationality,
       first_season AS career_start_year, last_season AS career_end_year, race_count,
       DATE '1900-01-01' AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current,
       'drivers.csv' AS source_file
FROM drivers LEFT JOIN {_career_spans_sql("driver_id")} USING (driver_id)
"""

DIM_CONSTRUCTOR = f"""
SELECT constructor_id, constructor_ref, full_name AS constructor_name, nationality,
       first_season, last_season, race_count, {era_sql("first_season")} AS era_classification,
       'constructors.csv' AS source_file
FROM constructors LEFT JOIN {_career_spans_sql("constructor_id")} USING (constructor_id)
"""

DIM_CIRCUIT = """
SELECT circuit_id, circuit_ref, full_name AS circuit_name, locality, country, lat, lng, alt,
       CASE WHEN country IN ('Monaco', 'Singapore', 'Azerbaijan') THEN 'street'
            WHEN country = 'United States' THEN 'mixed/permanent'
            WHEN country IN ('United Kingdom', 'Italy', 'Belgium') THEN 'permanent'
            ELSE 'unknown / requires enrichment' END AS surface_type,
       'circuits.csv' AS source_file
FROM circuits
"""

RESULTS_BY_ERA_AND_SURFACE = f"""
SELECT era_classification, surface_type, count(*) AS entries, count(*) FILTER (position_order = 1) AS wins,
       count(DISTINCT driver_id) AS driver_count, sum(coalesce(points, 0)) AS total_points
FROM ({FACT_RACE_RESULT})
JOIN drivers USING (driver_id)
JOIN ({DIM_CONSTRUCTOR}) USING (constructor_id)
JOIN ({DIM_CIRCUIT}) USING (circuit_id)
GROUP BY ALL
"""
