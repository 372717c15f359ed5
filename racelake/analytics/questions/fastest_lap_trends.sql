-- How did each circuit's fastest race lap change from visit to visit, and from era to era?
WITH best AS (
    SELECT circuit_id, season, era, min(fastest_lap_ms) AS best_lap_ms
    FROM race_results JOIN race_calendar USING (race_id)
    WHERE circuit_id IS NOT NULL AND season IS NOT NULL
    GROUP BY circuit_id, season, era
    HAVING best_lap_ms IS NOT NULL
)
-- Both windows hold one row per season.
SELECT circuit_id, season, era, best_lap_ms,
       best_lap_ms - lag(best_lap_ms) OVER (PARTITION BY circuit_id ORDER BY season) AS change_ms,
       avg(best_lap_ms) OVER (PARTITION BY circuit_id, era) AS era_avg_ms
FROM best
