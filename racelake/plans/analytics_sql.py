"""DuckDB reference queries for the jobs in ``analytics``, run against an archive."""

from racelake.analytics.questions import QUERY_KEY_COLUMNS
from racelake.plans.shared_sql import (
    RESULTS_WITH_RACES,
    DRIVER_NAME,
    FINISH_POSITION,
    TIMED_LAPS,
    era_sql,
    lap_ms,
    parse_file_sql,
)

RACE_WINNERS = f"""
SELECT result_id, race_id, season, driver_id, {DRIVER_NAME} AS driver_name, constructor_id
FROM {RESULTS_WITH_RACES} JOIN drivers USING (driver_id) WHERE position_order = 1
"""

WINS_PER_DRIVER = f"""
SELECT driver_name, count(*) AS race_wins, min(season) AS first_win, max(season) AS latest_win
FROM ({RACE_WINNERS}) GROUP BY ALL
"""

TOP_WINNERS = f"""
SELECT *, row_number() OVER (ORDER BY race_wins DESC, latest_win DESC NULLS LAST, driver_name)::int AS place
FROM ({WINS_PER_DRIVER})
QUALIFY place <= 10
"""

ORDERED_PREVIEW = """
SELECT row_number() OVER (
           ORDER BY season NULLS FIRST, race_round NULLS FIRST, position_order NULLS FIRST, result_id)::int AS row_no,
       result_id, season, race_round, full_name AS race_name, driver_id, constructor_id, position_order, points
FROM results LEFT JOIN races USING (race_id)
QUALIFY row_no <= 10
"""

FASTEST_LAPS = f"""
SELECT DISTINCT ON (race_id, driver_id)
       race_id, driver_id, lap AS fastest_lap_number, lap_time_ms AS fastest_lap_ms, lap_time AS fastest_lap_time
FROM {TIMED_LAPS}
ORDER BY lap_time_ms, lap, lap_time NULLS LAST
"""

FASTEST_LAP_OF_EACH_RACE = f"""
SELECT DISTINCT ON (race_id) * FROM ({FASTEST_LAPS}) ORDER BY fastest_lap_ms, fastest_lap_number, driver_id
"""

FASTEST_LAPS_FROM_LINES = f"""
SELECT DISTINCT ON (race_id, driver_id)
       race_id, driver_id, lap AS fastest_lap_number, lap_ms AS fastest_lap_ms, lap_time AS fastest_lap_time
FROM {parse_file_sql("lap_upload.csv")}
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL AND lap_ms IS NOT NULL
ORDER BY lap_ms, lap, lap_time NULLS LAST
"""

FASTEST_LAP_TRENDS = f"""
SELECT *, best_lap_ms - lag(best_lap_ms) OVER (PARTITION BY circuit_id ORDER BY season) AS change_ms,
       avg(best_lap_ms) OVER (PARTITION BY circuit_id, era) AS era_avg_ms
FROM (SELECT circuit_id, season, {era_sql("season")} AS era, min({lap_ms("fastest_lap_time")}) AS best_lap_ms
      FROM {RESULTS_WITH_RACES} WHERE circuit_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL)
WHERE best_lap_ms IS NOT NULL
"""

LAP_EVENTS = f"""
SELECT race_id, driver_id, lap, lap_time_ms, elapsed_ms,
       race_date
           + if(regexp_full_match(start_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}'), start_time, '14:00:00')::time
           + to_milliseconds(elapsed_ms) AS event_time
FROM (SELECT *, sum(lap_time_ms) OVER (PARTITION BY race_id, driver_id ORDER BY lap)::bigint AS elapsed_ms
      FROM (SELECT race_id, driver_id, lap, min(lap_time_ms) AS lap_time_ms FROM {TIMED_LAPS} GROUP BY ALL))
LEFT JOIN races USING (race_id)
"""

CIRCUIT_PROFITABILITY = f"""
SELECT constructor_id, circuit_id, race_count, total / race_count AS avg_points,
       rank() OVER (PARTITION BY constructor_id ORDER BY round(total / race_count, 9) DESC)::int AS circuit_rank,
       sum(total) OVER circuit / sum(race_count) OVER circuit AS circuit_avg_points
FROM (SELECT constructor_id, circuit_id, count(DISTINCT race_id) AS race_count, sum(coalesce(points, 0)) AS total
      FROM {RESULTS_WITH_RACES} WHERE constructor_id IS NOT NULL AND circuit_id IS NOT NULL GROUP BY ALL)
WINDOW circuit AS (PARTITION BY circuit_id)
"""

GRID_TO_FINISH = f"""
SELECT circuit_id, {era_sql("season")} AS era, grid, count(*) AS start_count,
       avg(position_order) AS avg_finish, avg(grid::bigint - position_order) AS avg_places_gained
FROM {RESULTS_WITH_RACES}
WHERE grid > 0 AND position_order IS NOT NULL AND circuit_id IS NOT NULL AND season IS NOT NULL
GROUP BY ALL
"""

GRID_PODIUM_RATE = f"""
SELECT circuit_id, grid, count(*) AS start_count, count(*) FILTER ({FINISH_POSITION} <= 3) AS podiums,
       podiums / start_count AS podium_rate
FROM {RESULTS_WITH_RACES}
WHERE grid > 0 AND {FINISH_POSITION} IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY circuit_id, grid
"""

QUALIFYING_VS_RACE_PACE = f"""
WITH paces AS (
    SELECT race_id, driver_id, rank() OVER (PARTITION BY race_id ORDER BY median(lap_ms::double)) AS pace_rank
    FROM lap_times WHERE lap_ms IS NOT NULL GROUP BY race_id, driver_id)
SELECT circuit_id, count(*) AS entries,
       if(least(count(DISTINCT grid), count(DISTINCT position_order)) > 1, corr(grid, position_order), NULL)
           AS grid_corr,
       if(least(count(DISTINCT pace_rank), count(DISTINCT position_order)) > 1, corr(pace_rank, position_order), NULL)
           AS pace_corr
FROM {RESULTS_WITH_RACES} JOIN paces USING (race_id, driver_id)
WHERE grid > 0 AND position_order IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY circuit_id
"""

HOME_ADVANTAGE = f"""
WITH sides AS (
    SELECT driver_id, lower(trim(nationality, ' ')) = lower(trim(country, ' ')) AS at_home, count(*) AS entries,
           avg(coalesce(points, 0)) AS mean, var_samp(coalesce(points, 0)) AS spread,
           count(DISTINCT coalesce(points, 0)) AS different
    FROM {RESULTS_WITH_RACES} JOIN drivers USING (driver_id) JOIN circuits USING (circuit_id)
    GROUP BY ALL)
SELECT driver_id, h.entries AS home_entries, a.entries AS away_entries,
       h.mean AS home_avg_points, a.mean AS away_avg_points, h.mean - a.mean AS points_difference,
       CASE WHEN h.entries > 1 AND a.entries > 1 AND (h.different > 1 OR a.different > 1)
            THEN (h.mean - a.mean) / sqrt(h.spread / h.entries + a.spread / a.entries) END AS t_statistic
FROM sides h JOIN sides a USING (driver_id)
WHERE h.at_home AND NOT a.at_home
"""

WET_CIRCUIT_PERFORMANCE = f"""
SELECT constructor_id, season, count(*) FILTER (wet) AS wet_entries, count(*) AS season_entries,
       avg(scored) FILTER (wet) AS wet_avg_points, avg(scored) AS season_avg_points,
       wet_avg_points - season_avg_points AS wet_delta
FROM (SELECT constructor_id, season, coalesce(points, 0) AS scored,
             circuit_ref IN ('spa', 'interlagos', 'suzuka') AS wet
      FROM {RESULTS_WITH_RACES} LEFT JOIN circuits USING (circuit_id))
WHERE constructor_id IS NOT NULL AND season IS NOT NULL
GROUP BY constructor_id, season HAVING wet_entries > 0
"""

PIT_STRATEGY_BY_DECADE = f"""
SELECT (floor(season / 10) * 10)::int AS decade, count(DISTINCT race_id) AS race_count,
       count(DISTINCT (race_id, driver_id)) AS entries, count(stop_no) AS stop_count,
       stop_count / entries AS stops_per_entry, avg(stop_ms) AS avg_stop_ms
FROM (SELECT DISTINCT season, race_id, driver_id FROM {RESULTS_WITH_RACES} SEMI JOIN pit_stops USING (race_id)
      WHERE season IS NOT NULL AND driver_id IS NOT NULL)
LEFT JOIN pit_stops USING (race_id, driver_id)
GROUP BY 1
"""

UNDERCUT_PIONEERS = """
WITH places AS (
    SELECT race_id, driver_id, lap::bigint AS lap, min(lap_position)::bigint AS place
    FROM lap_times WHERE lap_position IS NOT NULL GROUP BY ALL),
stops AS (SELECT DISTINCT race_id, driver_id, lap::bigint AS lap FROM pit_stops WHERE lap IS NOT NULL),
duels AS (
    SELECT s.race_id, s.driver_id, b.driver_id AS rival_id, s.lap AS n, min(answer.lap) AS m
    FROM stops s
    JOIN places a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap = s.lap - 1
    JOIN places b ON b.race_id = s.race_id AND b.lap = a.lap AND b.place = a.place - 1
    JOIN stops answer ON answer.race_id = s.race_id AND answer.driver_id = b.driver_id AND answer.lap >= s.lap
    GROUP BY ALL),
attempts AS (
    SELECT d.race_id, d.driver_id, a.place < b.place AS passed
    FROM duels d
    JOIN places a ON a.race_id = d.race_id AND a.driver_id = d.driver_id AND a.lap = m + 1
    JOIN places b ON b.race_id = d.race_id AND b.driver_id = d.rival_id AND b.lap = m + 1
    WHERE m BETWEEN n + 1 AND n + 3),
teams AS (SELECT DISTINCT ON (race_id, driver_id) race_id, driver_id, constructor_id FROM results ORDER BY result_id)
SELECT constructor_id, count(*) AS attempts, count(*) FILTER (passed) AS successes,
       min(season) FILTER (passed) AS first_success_season
FROM attempts JOIN teams USING (race_id, driver_id) LEFT JOIN races USING (race_id)
WHERE constructor_id IS NOT NULL
GROUP BY ALL
"""

CONSTRUCTOR_DOMINANCE = f"""
WITH leaders AS (
    SELECT constructor_id, season FROM {RESULTS_WITH_RACES} WHERE constructor_id IS NOT NULL AND season IS NOT NULL
    GROUP BY constructor_id, season
    QUALIFY rank() OVER (PARTITION BY season ORDER BY round(sum(coalesce(points, 0)), 9) DESC) = 1),
starts AS (FROM leaders l ANTI JOIN leaders o ON o.constructor_id = l.constructor_id AND o.season = l.season - 1),
ends AS (FROM leaders l ANTI JOIN leaders o ON o.constructor_id = l.constructor_id AND o.season = l.season + 1),
runs AS (
    SELECT constructor_id, season AS start_season,
           (SELECT min(season) FROM ends e WHERE e.constructor_id = s.constructor_id AND e.season >= s.season)
               AS end_season,
           (SELECT min(season) FROM starts n WHERE n.constructor_id = s.constructor_id AND n.season > s.season)
               AS next_start
    FROM starts s)
SELECT constructor_id, start_season, end_season, end_season - start_season + 1 AS run_length,
       next_start - end_season AS years_to_next_run
FROM runs
"""

RELIABILITY_TITLES = f"""
WITH totals AS (
    SELECT season, driver_id, sum(coalesce(points, 0)) AS total, count(*) FILTER (position_order = 1) AS wins,
           count(*) FILTER (status_text IN ('Engine', 'Gearbox', 'Suspension', 'Electrical', 'Brakes', 'Clutch',
                                            'Hydraulics', 'Cooling')) AS failures,
           coalesce(avg(coalesce(points, 0)) FILTER (finish_position IS NOT NULL), 0) AS per_finish
    FROM {RESULTS_WITH_RACES} LEFT JOIN statuses USING (status_id)
    WHERE driver_id IS NOT NULL AND season IS NOT NULL GROUP BY ALL),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY round(total, 9) DESC, wins DESC, driver_id) AS place
    FROM totals)
SELECT season, c.driver_id AS champion_id, r.driver_id AS runner_up_id, c.total - r.total AS title_margin,
       r.failures AS mechanical_failures, r.failures * r.per_finish AS points_lost,
       round(points_lost, 9) > round(title_margin, 9) AS decided_by_reliability
FROM placed c JOIN placed r USING (season)
WHERE c.place = 1 AND r.place = 2
"""

ERA_SUMMARY = f"""
SELECT {era_sql("season")} AS era, min(season) AS first_season, max(season) AS last_season, count(*) AS entries,
       count(DISTINCT race_id) AS race_count, count(DISTINCT driver_id) AS driver_count,
       count(DISTINCT constructor_id) AS constructor_count, avg((finish_position IS NULL)::int) AS unclassified_rate
FROM {RESULTS_WITH_RACES} WHERE season IS NOT NULL
GROUP BY ALL
"""

STINT_PACE = f"""
WITH laps AS (
    SELECT l.race_id, l.driver_id, l.lap, min(lap_time_ms)::bigint AS ms,
           coalesce(max(p.lap) FILTER (p.lap < l.lap), 0) AS last_stop_lap,
           l.lap <> last_stop_lap + 1 AND count(*) FILTER (p.lap = l.lap) = 0 AS candidate
    FROM {TIMED_LAPS} l LEFT JOIN pit_stops p USING (race_id, driver_id)
    GROUP BY l.race_id, l.driver_id, l.lap),
marked AS (
    SELECT *, candidate AND 100 * ms <= 107 * min(ms) FILTER (candidate) OVER stint AS clean
    FROM laps WINDOW stint AS (PARTITION BY race_id, driver_id, last_stop_lap))
SELECT race_id, driver_id, last_stop_lap, count(*) AS lap_count, max(lap) AS last_lap,
       count(*) FILTER (clean) AS clean_laps, avg(ms) FILTER (clean) AS mean_lap_ms,
       CASE WHEN clean_laps > 1 THEN round(regr_slope(ms, lap) FILTER (clean), 6) END AS loss_per_lap_ms
FROM marked GROUP BY race_id, driver_id, last_stop_lap
"""

REPORT_QUERIES = {
    "circuit_profitability": CIRCUIT_PROFITABILITY,
    "grid_to_finish": GRID_TO_FINISH,
    "grid_podium_rate": GRID_PODIUM_RATE,
    "qualifying_vs_race_pace": QUALIFYING_VS_RACE_PACE,
    "pit_strategy_by_decade": PIT_STRATEGY_BY_DECADE,
    "undercut_pioneers": UNDERCUT_PIONEERS,
    "constructor_dominance": CONSTRUCTOR_DOMINANCE,
    "home_advantage": HOME_ADVANTAGE,
    "wet_circuit_performance": WET_CIRCUIT_PERFORMANCE,
    "fastest_lap_trends": FASTEST_LAP_TRENDS,
    "reliability_titles": RELIABILITY_TITLES,
}


def _unpivot_sql(question: str) -> str:
    key_cols = ", ".join(QUERY_KEY_COLUMNS[question])
    value_cols = f"COLUMNS(* EXCLUDE ({key_cols}))"
    return f"""
SELECT '{question}' AS question, row_key, column_name,
       if(cell.is_figure, try_cast(cell.text AS double), NULL) AS figure,
       if(cell.is_figure, NULL, cell.text) AS exact_value
FROM (UNPIVOT (SELECT concat_ws('/', {key_cols}) AS row_key,
                      {{is_figure: typeof({value_cols}) = 'DOUBLE', text: {value_cols}::varchar}}
               FROM ({REPORT_QUERIES[question]}))
      ON COLUMNS(* EXCLUDE row_key) INTO NAME column_name VALUE cell)"""


ANALYST_REPORT = " UNION ALL ".join(map(_unpivot_sql, REPORT_QUERIES))
