-- How did the number and the length of pit stops change from decade to decade?
WITH stops AS (
    SELECT race_id, driver_id, count(stop_no) AS stops, count(pit_stop_ms) AS timed_stops, sum(pit_stop_ms) AS total_ms
    FROM race_pit_stops
    GROUP BY race_id, driver_id
),
per_race AS (
    SELECT race_id, count(*) AS entries, sum(stops) AS stops, sum(timed_stops) AS timed_stops, sum(total_ms) AS total_ms
    FROM (SELECT DISTINCT race_id, driver_id FROM race_results WHERE driver_id IS NOT NULL)
    LEFT JOIN stops USING (race_id, driver_id)
    GROUP BY race_id
)
SELECT season - pmod(season, 10) AS decade,
       count(*) AS race_count,
       sum(entries) AS entries,
       coalesce(sum(stops), 0) AS stop_count,
       coalesce(sum(stops), 0) / sum(entries) AS stops_per_entry,
       try_divide(sum(total_ms), sum(timed_stops)) AS avg_stop_ms
FROM per_race
JOIN race_calendar USING (race_id)
-- In a race without any pit data, no recorded stop does not mean that nobody stopped.
LEFT SEMI JOIN (SELECT DISTINCT race_id FROM race_pit_stops) USING (race_id)
WHERE season IS NOT NULL
GROUP BY decade
