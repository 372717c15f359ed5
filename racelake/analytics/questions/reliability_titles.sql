-- In which seasons did mechanical failures cost the runner-up more points than the title margin?
WITH campaigns AS (
    SELECT season, driver_id,
           sum(coalesce(points, 0)) AS total,
           count_if(position_order = 1) AS wins,
           count_if(array_contains(:mechanical_failures, status_text)) AS failures,
           avg(coalesce(points, 0)) FILTER (WHERE NOT finish_position_was_missing) AS per_finish
    FROM race_results
    JOIN race_calendar USING (race_id)
    LEFT JOIN race_statuses USING (status_id)
    WHERE driver_id IS NOT NULL AND season IS NOT NULL
    GROUP BY season, driver_id
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY season ORDER BY round(total, 9) DESC, wins DESC, driver_id) AS place
    FROM campaigns
),
-- Each task passes on only its own best two of a season. A failure is priced at the driver's mean points per finish.
duels AS (
    SELECT season,
           lag(driver_id) OVER title AS champion_id,
           driver_id AS runner_up_id,
           (lag(total) OVER title) - total AS title_margin,
           failures AS mechanical_failures,
           coalesce(failures * per_finish, 0) AS points_lost
    FROM placed
    WHERE place <= 2
    WINDOW title AS (PARTITION BY season ORDER BY place)
)
SELECT *, round(points_lost, 9) > round(title_margin, 9) AS decided_by_reliability
FROM duels
WHERE champion_id IS NOT NULL
