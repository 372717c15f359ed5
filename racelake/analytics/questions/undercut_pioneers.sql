-- Which teams tried to pass the car ahead by stopping before it, and when did they first succeed?
WITH places AS (
    SELECT race_id, driver_id, bigint(lap) AS lap, bigint(min(lap_position)) AS place
    FROM reported_laps
    WHERE lap_position IS NOT NULL
    GROUP BY ALL
),
stops AS (
    SELECT *, lag(lap) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS previous_stop
    FROM (SELECT DISTINCT race_id, driver_id, bigint(lap) AS lap FROM race_pit_stops WHERE lap IS NOT NULL)
),
-- A stop may open a duel, or be the first answer to one that was opened a few laps before.
duties AS (
    SELECT race_id, driver_id, attacks,
           if(attacks, lap, lap - delay) AS early_lap,
           if(attacks, lap + delay, lap) AS late_lap
    FROM stops
    LATERAL VIEW explode(sequence(1, :undercut_laps)) AS delay
    LATERAL VIEW explode(array(true, false)) AS attacks
    WHERE attacks OR previous_stop IS NULL OR previous_stop < lap - delay
),
teams AS (
    SELECT race_id, driver_id, min_by(constructor_id, result_id) AS constructor_id
    FROM race_results
    GROUP BY race_id, driver_id
),
-- A feed can report many cars in one place. They are counted by team and outcome, and never paired.
outcomes AS (
    SELECT car.race_id, early_lap, late_lap,
           entering.place - int(attacks) AS place_at_stake,
           leaving.place AS place_after,
           if(attacks, constructor_id, NULL) AS constructor_id,
           count_if(attacks) AS attackers,
           count_if(NOT attacks) AS defenders
    FROM duties AS car
    JOIN places AS entering
      ON entering.race_id = car.race_id AND entering.driver_id = car.driver_id AND entering.lap = early_lap - 1
    JOIN places AS leaving
      ON leaving.race_id = car.race_id AND leaving.driver_id = car.driver_id AND leaving.lap = late_lap + 1
    LEFT JOIN teams ON teams.race_id = car.race_id AND teams.driver_id = car.driver_id
    GROUP BY ALL
),
duels AS (
    SELECT race_id, constructor_id,
           attackers * sum(defenders) OVER duel AS attempts,
           attackers * (sum(defenders) OVER duel - sum(defenders) OVER level_or_ahead) AS successes
    FROM outcomes
    WINDOW duel AS (PARTITION BY race_id, early_lap, late_lap, place_at_stake),
           level_or_ahead AS (PARTITION BY race_id, early_lap, late_lap, place_at_stake ORDER BY place_after)
)
SELECT constructor_id,
       sum(attempts) AS attempts,
       sum(successes) AS successes,
       min(season) FILTER (WHERE duels.successes > 0) AS first_success_season
FROM duels LEFT JOIN race_calendar USING (race_id)
WHERE constructor_id IS NOT NULL AND attempts > 0
GROUP BY constructor_id
