-- Which constructors beat their season's average at the historically wet circuits?
WITH entries AS (
    SELECT constructor_id, season, coalesce(points, 0) AS scored, array_contains(:wet_circuits, circuit_ref) AS wet
    FROM race_results
    JOIN race_calendar USING (race_id)
    LEFT JOIN race_circuits USING (circuit_id)
    WHERE constructor_id IS NOT NULL AND season IS NOT NULL
)
SELECT constructor_id, season,
       count_if(wet) AS wet_entries,
       count(*) AS season_entries,
       avg(scored) FILTER (WHERE wet) AS wet_avg_points,
       avg(scored) AS season_avg_points,
       avg(scored) FILTER (WHERE wet) - avg(scored) AS wet_delta
FROM entries
GROUP BY constructor_id, season
HAVING wet_entries > 0
