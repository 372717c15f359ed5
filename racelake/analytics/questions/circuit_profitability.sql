-- At which circuits does each constructor score the most points per race?
WITH per_race AS (
    SELECT race_id, constructor_id, sum(coalesce(points, 0)) AS points
    FROM race_results
    WHERE constructor_id IS NOT NULL
    GROUP BY race_id, constructor_id
),
per_team AS (
    SELECT constructor_id, circuit_id, count(*) AS race_count, sum(points) AS points
    FROM per_race JOIN race_calendar USING (race_id)
    WHERE circuit_id IS NOT NULL
    GROUP BY constructor_id, circuit_id
),
ranked AS (
    -- The window holds one row per circuit.
    SELECT constructor_id, circuit_id, race_count, points / race_count AS avg_points,
           rank() OVER (PARTITION BY constructor_id ORDER BY round(points / race_count, 9) DESC) AS circuit_rank
    FROM per_team
),
per_circuit AS (
    SELECT circuit_id, sum(points) / sum(race_count) AS circuit_avg_points FROM per_team GROUP BY circuit_id
)
SELECT ranked.*, circuit_avg_points
FROM ranked JOIN per_circuit ON ranked.circuit_id = per_circuit.circuit_id
