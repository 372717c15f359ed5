-- Does the grid or race pace track the finishing order more closely at each circuit?
WITH paces AS (
    SELECT race_id, driver_id, median(lap_ms) AS pace_ms
    FROM reported_laps
    WHERE lap_ms IS NOT NULL
    GROUP BY race_id, driver_id
),
-- A very large field is ranked in blocks of 10 ms, so that only one row per block meets in its race's window.
in_blocks AS (
    SELECT race_id, driver_id, block, rank() OVER (PARTITION BY race_id, block ORDER BY pace_ms) AS rank_in_block
    FROM (SELECT *, floor(pace_ms / 10) AS block FROM paces)
),
blocks AS (
    SELECT race_id, block, sum(count(*)) OVER (PARTITION BY race_id ORDER BY block) - count(*) AS faster_drivers
    FROM in_blocks
    GROUP BY race_id, block
),
starts AS (
    SELECT circuit_id, grid, position_order, faster_drivers + rank_in_block AS pace_rank
    FROM in_blocks
    JOIN blocks USING (race_id, block)
    JOIN race_results USING (race_id, driver_id)
    JOIN race_calendar USING (race_id)
    WHERE grid > 0 AND position_order IS NOT NULL AND circuit_id IS NOT NULL
)
-- The built-in corr raises on a constant.
SELECT circuit_id,
       count(*) AS entries,
       CASE WHEN min(grid) < max(grid) AND min(position_order) < max(position_order)
            THEN covar_pop(grid, position_order) / sqrt(var_pop(grid) * var_pop(position_order))
       END AS grid_corr,
       CASE WHEN min(pace_rank) < max(pace_rank) AND min(position_order) < max(position_order)
            THEN covar_pop(pace_rank, position_order) / sqrt(var_pop(pace_rank) * var_pop(position_order))
       END AS pace_corr
FROM starts
GROUP BY circuit_id
