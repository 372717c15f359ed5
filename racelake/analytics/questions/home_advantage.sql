-- Does each driver score significantly more in their home country? The statistic is Welch's t.
WITH sides AS (
    SELECT driver_id, lower(trim(nationality)) = lower(trim(country)) AS at_home,
           count(*) AS entries,
           avg(scored) AS mean,
           var_samp(scored) / count(*) AS variance_of_mean,
           min(scored) < max(scored) AS varies
    FROM (SELECT race_id, driver_id, coalesce(points, 0) AS scored FROM race_results)
    JOIN race_calendar USING (race_id)
    JOIN race_circuits USING (circuit_id)
    JOIN race_drivers USING (driver_id)
    GROUP BY ALL
),
side_by_side AS (
    SELECT driver_id,
           max(struct(sides.*)) FILTER (WHERE at_home) AS home,
           max(struct(sides.*)) FILTER (WHERE NOT at_home) AS away
    FROM sides
    GROUP BY driver_id
)
SELECT driver_id,
       home.entries AS home_entries,
       away.entries AS away_entries,
       home.mean AS home_avg_points,
       away.mean AS away_avg_points,
       home.mean - away.mean AS points_difference,
       CASE WHEN home.varies OR away.varies
            THEN try_divide(home.mean - away.mean, sqrt(home.variance_of_mean + away.variance_of_mean))
       END AS t_statistic
FROM side_by_side
WHERE home IS NOT NULL AND away IS NOT NULL
