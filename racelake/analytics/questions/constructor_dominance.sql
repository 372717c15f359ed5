-- For how many seasons in a row did a constructor score the most points, and how long did it wait for its next run?
WITH totals AS (
    SELECT season, constructor_id, round(sum(coalesce(points, 0)), 9) AS points
    FROM race_results JOIN race_calendar USING (race_id)
    WHERE constructor_id IS NOT NULL AND season IS NOT NULL
    GROUP BY season, constructor_id
),
-- Each task passes on only its own leaders of a season. Along a run, season minus row number stays the same.
leaders AS (
    SELECT constructor_id, season, season - row_number() OVER (PARTITION BY constructor_id ORDER BY season) AS run
    FROM (SELECT *, rank() OVER (PARTITION BY season ORDER BY points DESC) AS place FROM totals)
    WHERE place = 1
),
runs AS (
    SELECT constructor_id, min(season) AS start_season, max(season) AS end_season
    FROM leaders
    GROUP BY constructor_id, run
)
SELECT constructor_id, start_season, end_season,
       end_season - start_season + 1 AS run_length,
       lead(start_season) OVER (PARTITION BY constructor_id ORDER BY start_season) - end_season AS years_to_next_run
FROM runs
