"""DuckDB reference queries for the jobs in ``features``, run against an archive."""

from racelake.plans.lakehouse_sql import PIT_SUMMARY, SILVER_QUALIFYING
from racelake.plans.shared_sql import (
    RESULTS_WITH_RACES,
    FINISH_POSITION,
    parse_file_sql,
)

_CHRONOLOGICAL_ORDER = "ORDER BY season, race_round, race_id"
_HAS_SEASON_AND_ROUND = "season IS NOT NULL AND race_round IS NOT NULL"
_IS_HOLDOUT = "season BETWEEN 2022 AND 2024"


def _points_form_sql(id_col: str) -> str:
    return f"""
    SELECT race_id, {id_col}, race_points,
           sum(race_points) OVER (PARTITION BY {id_col} {_CHRONOLOGICAL_ORDER} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
               AS points_form
    FROM (SELECT race_id, {id_col}, season, race_round,
                 max(points) - lag(max(points), 1, 0) OVER (PARTITION BY {id_col}, season {_CHRONOLOGICAL_ORDER})
                     AS race_points
          FROM standings JOIN races USING (race_id)
          WHERE {id_col} IS NOT NULL AND points IS NOT NULL AND {_HAS_SEASON_AND_ROUND}
          GROUP BY race_id, {id_col}, season, race_round)"""


def _pre_race_form_sql(id_col: str) -> str:
    return f"""
    SELECT race_id, driver_id, sum(race_points) AS form
    FROM (SELECT e.race_id, e.driver_id, race_points
          FROM entries e JOIN (FROM ({_points_form_sql(id_col)}) JOIN races USING (race_id)) f
            ON f.{id_col} = e.{id_col} AND (f.season, f.race_round, f.race_id) < (e.season, e.race_round, e.race_id)
          QUALIFY row_number() OVER (
              PARTITION BY e.race_id, e.driver_id ORDER BY f.season DESC, f.race_round DESC, f.race_id DESC) <= 3)
    GROUP BY ALL"""


def _impute_mean_sql(column: str) -> str:
    return f"coalesce({column}, avg({column}) FILTER (NOT is_holdout) OVER (), 0) AS {column}"


def _category_index_sql(column: str) -> str:
    return f"""SELECT {column}, row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS number
        FROM entries WHERE NOT {_IS_HOLDOUT} AND {column} IS NOT NULL GROUP BY {column}"""


ROLLING_Q3_RATE = f"""
SELECT race_id, driver_id, in_q3, (count(*) OVER previous)::int AS prior_races, avg(in_q3) OVER previous AS q3_rate
FROM (SELECT race_id, driver_id, season, race_round, (min(qualifying_position) <= 10)::int AS in_q3
      FROM qualifying JOIN races USING (race_id)
      WHERE driver_id IS NOT NULL AND qualifying_position IS NOT NULL AND {_HAS_SEASON_AND_ROUND}
      GROUP BY ALL)
WINDOW previous AS (PARTITION BY driver_id {_CHRONOLOGICAL_ORDER} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

DRIVER_POINTS_FORM = _points_form_sql("driver_id")

CONSTRUCTOR_POINTS_FORM = _points_form_sql("constructor_id")

POINTS_RECONCILIATION = f"""
SELECT race_id, constructor_id, result_points, reported_points, race_points AS standing_points,
       round(greatest(result_points, reported_points, race_points) - least(result_points, reported_points, race_points),
             6) AS spread,
       CASE WHEN spread > 0 THEN 'differ' WHEN result_points + reported_points + race_points IS NULL THEN 'incomplete'
            ELSE 'agree' END AS verdict
FROM (SELECT race_id, constructor_id, sum(points) AS result_points FROM results GROUP BY ALL)
FULL JOIN (SELECT race_id, constructor_id, max(points) AS reported_points
           FROM {parse_file_sql("constructor_results.csv")} GROUP BY ALL) USING (race_id, constructor_id)
FULL JOIN ({CONSTRUCTOR_POINTS_FORM}) USING (race_id, constructor_id)
WHERE race_id IS NOT NULL AND constructor_id IS NOT NULL AND spread IS NOT NULL
"""

GAP_TO_POLE = f"""
WITH timed AS ({SILVER_QUALIFYING}),
poles AS (
    SELECT race_id, min(q1_ms) AS pole_1, min(q2_ms) AS pole_2, min(q3_ms) AS pole_3, min(best_qualifying_ms) AS pole
    FROM timed GROUP BY ALL)
SELECT qualify_id, race_id, driver_id, q1_ms - pole_1 AS q1_gap_ms, q2_ms - pole_2 AS q2_gap_ms,
       q3_ms - pole_3 AS q3_gap_ms, best_qualifying_ms - pole AS best_gap_ms
FROM timed LEFT JOIN poles USING (race_id)
"""

CIRCUIT_PODIUM_RATE = f"""
SELECT DISTINCT race_id, constructor_id, circuit_id,
       count(*) OVER earlier AS prior_entries,
       count(*) FILTER ({FINISH_POSITION} <= 3) OVER earlier AS prior_podiums,
       avg(({FINISH_POSITION} <= 3)::int) OVER earlier AS podium_rate
FROM {RESULTS_WITH_RACES}
WHERE {FINISH_POSITION} IS NOT NULL AND constructor_id IS NOT NULL AND circuit_id IS NOT NULL AND {_HAS_SEASON_AND_ROUND}
WINDOW earlier AS (PARTITION BY constructor_id, circuit_id {_CHRONOLOGICAL_ORDER} RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
"""

PRE_RACE_STANDING = f"""
SELECT DISTINCT ON (result_id)
       result_id, r.race_id, r.driver_id, s.race_round AS standing_round, standing_position AS standing_before
FROM {RESULTS_WITH_RACES} r
LEFT JOIN (FROM standings JOIN races USING (race_id) WHERE standing_position IS NOT NULL) s
  ON s.driver_id = r.driver_id AND s.season = r.season AND s.race_round < r.race_round
ORDER BY s.race_round DESC, standing_position
"""

Q3_FEATURES = f"""
WITH teams AS (
    SELECT DISTINCT ON (race_id, driver_id) race_id, driver_id, constructor_id
    FROM qualifying ORDER BY qualifying_position NULLS LAST, qualify_id),
entries AS (FROM ({ROLLING_Q3_RATE}) JOIN teams USING (race_id, driver_id) JOIN races USING (race_id))
SELECT race_id, driver_id, constructor_id, circuit_id, season, q3_rate,
       d.form AS driver_form, c.form AS constructor_form, in_q3, {_IS_HOLDOUT} AS is_holdout
FROM entries
LEFT JOIN ({_pre_race_form_sql("driver_id")}) d USING (race_id, driver_id)
LEFT JOIN ({_pre_race_form_sql("constructor_id")}) c USING (race_id, driver_id)
"""

Q3_SCALED_FEATURES = f"""
SELECT race_id, driver_id, is_holdout,
       coalesce((season - earliest) / nullif(latest - earliest, 0), 0.5)::double AS season_scaled,
       {_impute_mean_sql("q3_rate")}, {_impute_mean_sql("driver_form")}, {_impute_mean_sql("constructor_form")}
FROM (SELECT *, min(season) FILTER (NOT is_holdout) OVER () AS earliest,
             max(season) FILTER (NOT is_holdout) OVER () AS latest
      FROM ({Q3_FEATURES}))
"""

PODIUM_FEATURES = f"""
WITH entries AS (FROM {RESULTS_WITH_RACES} WHERE driver_id IS NOT NULL AND {FINISH_POSITION} IS NOT NULL AND {_HAS_SEASON_AND_ROUND}),
gaps AS (SELECT race_id, driver_id, min(best_gap_ms) AS gap_to_pole_ms FROM ({GAP_TO_POLE}) GROUP BY ALL),
stops AS (
    SELECT race_id, driver_id, coalesce(pit_stop_count, 0) AS made,
           lag(made) OVER (PARTITION BY driver_id {_CHRONOLOGICAL_ORDER}) AS made_before
    FROM (SELECT DISTINCT race_id, driver_id, season, race_round FROM entries)
    LEFT JOIN ({PIT_SUMMARY}) USING (race_id, driver_id))
SELECT result_id, race_id, driver_id, constructor_id, entries.circuit_id, season, grid,
       gap_to_pole_ms, podium_rate, standing_before, made AS pit_stop_count, made_before AS previous_pit_stop_count,
       ({FINISH_POSITION} <= 3)::int AS is_podium, {_IS_HOLDOUT} AS is_holdout
FROM entries
JOIN stops USING (race_id, driver_id)
JOIN (SELECT result_id, standing_before FROM ({PRE_RACE_STANDING})) USING (result_id)
LEFT JOIN gaps USING (race_id, driver_id)
LEFT JOIN ({CIRCUIT_PODIUM_RATE}) USING (race_id, constructor_id)
"""

CATEGORICAL_ENCODING = f"""
WITH entries AS (FROM {RESULTS_WITH_RACES} WHERE season IS NOT NULL),
teams AS ({_category_index_sql("constructor_id")}),
tracks AS ({_category_index_sql("circuit_id")})
SELECT result_id, coalesce(teams.number, k)::int AS constructor_slot,
       (k + 1 + coalesce(tracks.number, l))::int AS circuit_slot, (k + l + 2)::int AS vector_size
FROM (SELECT *, (SELECT count(*) FROM teams) AS k, (SELECT count(*) FROM tracks) AS l FROM entries)
LEFT JOIN teams USING (constructor_id)
LEFT JOIN tracks USING (circuit_id)
"""
