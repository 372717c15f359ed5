"""Reference DuckDB batch queries over an archive for the expected final output of the ``streaming`` jobs."""

from racelake.plans.shared_sql import lap_ms, parse_file_sql

_WATERMARKS = """(
    SELECT slice_no,
           max(max(lap_timestamp)) OVER (ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 SECONDS AS cutoff
    FROM lap_times GROUP BY slice_no)"""

# Correlated subquery fragments; the outer query must alias its lap rows as l.
_CAR_PIT_STOPS = "pit_stops p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id"
_PIT_FLAG = f"EXISTS (FROM {_CAR_PIT_STOPS} AND p.lap = l.lap)"
_LAST_STOP_LAP = (
    f"(SELECT coalesce(max(p.lap), 0) FROM {_CAR_PIT_STOPS} AND p.lap < l.lap)"
)

RACE_BOARD = f"""
WITH crossings AS (
    SELECT race_id, driver_id, lap, min(epoch_us(lap_timestamp)) AS crossed,
           (crossed - min(crossed) OVER (PARTITION BY race_id, lap)) // 1000 AS gap_to_leader_ms
    FROM lap_times JOIN {_WATERMARKS} USING (slice_no)
    WHERE lap_timestamp IS NOT NULL AND (cutoff IS NULL OR lap_timestamp >= cutoff)
    GROUP BY race_id, driver_id, lap)
SELECT race_id, driver_id, lap,
       row_number() OVER (PARTITION BY race_id ORDER BY lap DESC, crossed, driver_id)::int AS race_position,
       gap_to_leader_ms, lap - {_LAST_STOP_LAP} AS stint_lap, {_PIT_FLAG} AS pit_flag
FROM (SELECT DISTINCT ON (race_id, driver_id) * FROM crossings ORDER BY lap DESC) l
"""

BOARD_UPDATES = f"""
WITH crossings AS (
    SELECT so_far.slice_no, race_id, driver_id, lap, min(epoch_us(lap_timestamp)) AS crossed,
           (crossed - min(crossed) OVER (PARTITION BY so_far.slice_no, race_id, lap)) // 1000 AS gap_to_leader_ms
    FROM lap_times JOIN {_WATERMARKS} own USING (slice_no) JOIN {_WATERMARKS} so_far ON own.slice_no <= so_far.slice_no
    WHERE lap_timestamp >= coalesce(own.cutoff, lap_timestamp)
    GROUP BY so_far.slice_no, race_id, driver_id, lap),
boards AS (
    SELECT slice_no, race_id, driver_id, lap,
           (row_number() OVER on_the_road)::int AS race_position,
           gap_to_leader_ms, lap - {_LAST_STOP_LAP} AS stint_lap, {_PIT_FLAG} AS pit_flag
    FROM (SELECT DISTINCT ON (slice_no, race_id, driver_id) * FROM crossings ORDER BY lap DESC) l
    WINDOW on_the_road AS (PARTITION BY slice_no, race_id ORDER BY lap DESC, crossed, driver_id))
SELECT * FROM boards
QUALIFY (lap, race_position, gap_to_leader_ms) IS DISTINCT FROM
        lag((lap, race_position, gap_to_leader_ms)) OVER (PARTITION BY race_id, driver_id ORDER BY slice_no)
"""

UPLOAD_TOTALS = f"""
SELECT race_id, driver_id, count(*) AS lap_rows, count(time_ms) AS timed_rows,
       max(lap) AS last_lap, min(time_ms) AS best_lap_ms
FROM (SELECT *, coalesce(lap_ms, {lap_ms("lap_time")}) AS time_ms FROM {parse_file_sql("lap_upload.csv")})
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY ALL
"""

LATE_LAPS = f"""
SELECT slice_no, cutoff,
       count(lap_timestamp) - count(*) FILTER (lap_timestamp < cutoff) AS accepted_rows,
       count(*) FILTER (lap_timestamp < cutoff) AS late_rows,
       count(*) - count(lap_timestamp) AS untimed_rows
FROM lap_times JOIN {_WATERMARKS} USING (slice_no)
GROUP BY ALL
"""

LAP_WINDOWS = """
SELECT window_start, window_start + INTERVAL 90 SECONDS AS window_end, race_id, driver_id,
       count(*) AS lap_rows, min(lap_ms) AS best_lap_ms,
       first(lap_position ORDER BY lap_timestamp DESC, lap_position DESC) FILTER (lap_position IS NOT NULL)
           AS latest_position
FROM (SELECT *, to_timestamp(floor(epoch_us(lap_timestamp) / 90e6) * 90) AS window_start FROM lap_times)
WHERE lap_timestamp IS NOT NULL
GROUP BY window_start, race_id, driver_id
"""

LEADERBOARD = """
SELECT race_id, lap, driver_id,
       row_number() OVER (PARTITION BY race_id, lap ORDER BY crossed, driver_id)::int AS race_position,
       (crossed - min(crossed) OVER (PARTITION BY race_id, lap)) // 1000 AS gap_to_leader_ms
FROM (SELECT race_id, lap, driver_id, min(epoch_us(lap_timestamp)) AS crossed
      FROM lap_times WHERE lap_timestamp IS NOT NULL GROUP BY ALL)
"""

POSITION_CHANGES = """
WITH reports AS (
    SELECT DISTINCT ON (race_id, driver_id, lap) race_id, driver_id, lap, lap_position
    FROM lap_times WHERE lap_timestamp IS NOT NULL AND lap_position IS NOT NULL
    ORDER BY lap_timestamp, lap_position)
SELECT r.*, p.lap_position AS previous_position, p.lap_position - r.lap_position AS places_gained
FROM reports r LEFT JOIN reports p ON p.race_id = r.race_id AND p.driver_id = r.driver_id AND p.lap = r.lap - 1
"""

STINTS = f"""
SELECT race_id, driver_id, lap, {_PIT_FLAG} AS pit_flag, lap - {_LAST_STOP_LAP} AS stint_lap FROM lap_times l
"""

PIT_WINDOW_ALERTS = f"""
SELECT race_id, driver_id, last_stop_lap, min(lap) AS alert_lap, max(lap) AS latest_lap
FROM (SELECT race_id, driver_id, lap, {_LAST_STOP_LAP} AS last_stop_lap FROM lap_times l)
WHERE lap - last_stop_lap >= 12
GROUP BY ALL
"""

LATEST_LAPS = """
SELECT DISTINCT ON (race_id, driver_id)
       race_id, driver_id, lap, slice_no, lap_ms, lap_position,
       count(*) OVER (PARTITION BY race_id, driver_id) AS rows_seen
FROM lap_times
ORDER BY lap DESC, slice_no DESC, lap_ms DESC NULLS LAST, lap_position DESC NULLS LAST
"""

AUDIT_SUMMARY = """
SELECT slice_no, race_id, count(*) AS event_count, count(DISTINCT driver_id) AS driver_count,
       sum(lap_ms)::bigint AS total_lap_ms, min(lap_timestamp) AS first_event, max(lap_timestamp) AS last_event
FROM lap_times
GROUP BY ALL
"""

PIT_REJOINS = """
WITH places AS (SELECT race_id, driver_id, lap::bigint AS lap, min(lap_position) AS place FROM lap_times GROUP BY ALL)
SELECT s.*, b.place AS place_before, a.place AS place_after, a.place - b.place AS places_lost
FROM (SELECT race_id, driver_id, lap, min(stop_ms) AS stop_ms FROM pit_stops WHERE lap IS NOT NULL GROUP BY ALL) s
LEFT JOIN places b ON b.race_id = s.race_id AND b.driver_id = s.driver_id AND b.lap + 1 = s.lap
LEFT JOIN places a ON a.race_id = s.race_id AND a.driver_id = s.driver_id AND a.lap - 1 = s.lap
"""
