-- How does a starting place translate into a finishing place, by circuit and era? Retirements count.
SELECT circuit_id, era, grid,
       count(*) AS start_count,
       avg(position_order) AS avg_finish,
       avg(bigint(grid) - position_order) AS avg_places_gained
FROM race_results JOIN race_calendar USING (race_id)
WHERE grid > 0 AND position_order IS NOT NULL AND circuit_id IS NOT NULL AND season IS NOT NULL
GROUP BY circuit_id, era, grid
