-- What share of the starts from each grid place end on the podium, by circuit?
SELECT circuit_id, grid,
       count(*) AS start_count,
       count_if(finish_position <= 3) AS podiums,
       count_if(finish_position <= 3) / count(*) AS podium_rate
FROM race_results JOIN race_calendar USING (race_id)
WHERE grid > 0 AND finish_position IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY circuit_id, grid
