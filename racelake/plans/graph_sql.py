"""Reference DuckDB queries over an archive for the expected output of the ``graph`` jobs."""

from racelake.plans.shared_sql import RESULTS_WITH_RACES, DRIVER_NAME

_LINKS_CTE = """links AS (
    SELECT DISTINCT src, dst FROM constructor_links
    WHERE src <> dst
      AND src IN (SELECT constructor_id FROM constructors) AND dst IN (SELECT constructor_id FROM constructors))"""

_TEAMS_CTE = f"""teams AS (
    SELECT constructor_id, full_name AS constructor_name, nationality, min(season) AS first_season,
           max(season) AS last_season, count(*) FILTER (position_order = 1) AS total_wins
    FROM constructors LEFT JOIN {RESULTS_WITH_RACES} USING (constructor_id) GROUP BY ALL)"""

_DYNASTIES_CTE = """related(constructor_id, relative_id) AS (
    SELECT constructor_id, constructor_id FROM constructors
    UNION
    SELECT dst, relative_id FROM related JOIN (FROM links UNION SELECT dst, src FROM links) ON src = constructor_id
    WHERE relative_id < dst),
dynasties AS (SELECT constructor_id, min(relative_id) AS dynasty_id FROM related GROUP BY ALL)"""

_CAREER_VERTICES_CTE = """vertices AS (
    SELECT 'd:' || driver_id AS id, 'driver' AS vertex_type, driver_id AS vertex_id FROM drivers
    UNION ALL SELECT 'c:' || constructor_id, 'constructor', constructor_id FROM constructors)"""

_PAGERANK_STEPS = ", ".join(
    f"""step_{step + 1} AS MATERIALIZED (
    SELECT v.id, 0.15 + 0.85 * coalesce(sum(score * share), 0) AS score
    FROM vertices v LEFT JOIN (shares JOIN step_{step} s ON s.id = src) ON dst = v.id GROUP BY v.id)"""
    for step in range(10)
)

# Computes scores(id, score) from vertices(id) and edges(src, dst, weight).
_PAGERANK_CTE = f"""shares AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM edges),
step_0 AS (SELECT id, 1::double AS score FROM vertices),
{_PAGERANK_STEPS},
scores AS (SELECT id, score * count(*) OVER () / sum(score) OVER () AS score FROM step_10)"""

LINEAGE_GRAPH = f"""
WITH {_LINKS_CTE}, {_TEAMS_CTE}
SELECT *, (SELECT count(*) FROM links WHERE dst = constructor_id) AS predecessors,
       (SELECT count(*) FROM links WHERE src = constructor_id) AS successors
FROM teams
"""

LINEAGE_EDGES = f"WITH {_LINKS_CTE} SELECT DISTINCT * FROM constructor_links SEMI JOIN links USING (src, dst)"

LINEAGE_PAGERANK = f"""
WITH {_LINKS_CTE}, vertices AS (SELECT constructor_id AS id FROM constructors),
edges AS (SELECT *, 1::double AS weight FROM links), {_PAGERANK_CTE}
SELECT id AS constructor_id, score FROM scores
"""

LINEAGE_COMPONENTS = f"""
WITH RECURSIVE {_LINKS_CTE}, {_DYNASTIES_CTE}
SELECT *, count(*) OVER (PARTITION BY dynasty_id) AS dynasty_size FROM dynasties
"""

LINEAGE_SHORTEST_PATHS = f"""
WITH RECURSIVE {_LINKS_CTE},
paths(ancestor_id, descendant_id, hops) USING KEY (ancestor_id, descendant_id) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.ancestor_id, dst, p.hops + 1 FROM paths p JOIN links ON src = p.descendant_id
    ANTI JOIN recurring.paths known ON known.ancestor_id = p.ancestor_id AND known.descendant_id = dst
    WHERE dst <> p.ancestor_id)
SELECT * FROM paths
"""

LINEAGE_WINNER_DISTANCE = f"""
WITH RECURSIVE {_LINKS_CTE}, {_TEAMS_CTE},
reached(constructor_id, hops) USING KEY (constructor_id) AS (
    SELECT constructor_id, 0 FROM teams WHERE total_wins > 0
    UNION ALL
    SELECT DISTINCT dst, r.hops + 1
    FROM reached r JOIN (FROM links UNION SELECT dst, src FROM links) ON src = r.constructor_id
    ANTI JOIN recurring.reached known ON known.constructor_id = dst)
SELECT * FROM reached
"""

LINEAGE_TEAM_PATHS = f"""
WITH RECURSIVE {_LINKS_CTE}, {_TEAMS_CTE}, {_DYNASTIES_CTE},
pairs AS (
    SELECT ranked[1] AS from_id, ranked[2] AS to_id
    FROM (SELECT list(constructor_id ORDER BY total_wins DESC, constructor_id) AS ranked
          FROM dynasties JOIN teams USING (constructor_id) GROUP BY dynasty_id)),
routes(from_id, to_id, route) USING KEY (from_id, to_id) AS (
    SELECT from_id, from_id, [from_id] FROM pairs
    UNION ALL
    SELECT r.from_id, dst, min(list_append(r.route, dst))
    FROM routes r JOIN (FROM links UNION SELECT dst, src FROM links) ON src = r.to_id
    ANTI JOIN recurring.routes known ON known.from_id = r.from_id AND known.to_id = dst
    GROUP BY ALL),
steps AS (SELECT *, unnest(range(len(route)))::int AS step_no FROM routes JOIN pairs USING (from_id, to_id))
SELECT from_id, to_id, step_no, constructor_id, full_name AS constructor_name,
       CASE WHEN src IS NOT NULL THEN 'forward' WHEN step_no > 0 THEN 'backward' END AS direction,
       (len(route) - 1)::int AS hops
FROM steps JOIN constructors ON constructor_id = route[step_no + 1]
LEFT JOIN links ON src = route[step_no] AND dst = constructor_id
"""

LINEAGE_CHAINS = f"""
WITH {_LINKS_CTE}
SELECT a.src AS first_id, a.dst AS second_id, b.dst AS third_id,
       x.full_name AS first_name, y.full_name AS second_name, z.full_name AS third_name
FROM links a JOIN links b ON a.dst = b.src AND a.src <> b.dst
JOIN constructors x ON x.constructor_id = a.src
JOIN constructors y ON y.constructor_id = a.dst
JOIN constructors z ON z.constructor_id = b.dst
"""

DYNASTY_SUMMARY = f"""
WITH RECURSIVE {_LINKS_CTE}, {_TEAMS_CTE}, {_DYNASTIES_CTE}
SELECT dynasty_id, count(*) AS members, min(first_season) AS first_season, max(last_season) AS last_season,
       sum(total_wins)::bigint AS total_wins,
       first(constructor_id ORDER BY total_wins DESC, constructor_id) AS top_constructor_id
FROM dynasties JOIN teams USING (constructor_id)
GROUP BY dynasty_id HAVING count(*) > 1
"""

CAREER_EDGES = f"""
SELECT driver_id, constructor_id, season, 'd:' || driver_id AS src, 'c:' || constructor_id AS dst,
       sum(coalesce(points, 0)) AS points, count(*) FILTER (position_order = 1) AS wins
FROM {RESULTS_WITH_RACES} SEMI JOIN drivers USING (driver_id) SEMI JOIN constructors USING (constructor_id)
WHERE season IS NOT NULL
GROUP BY ALL
"""

CAREER_VERTICES = f"""
SELECT 'd:' || driver_id AS id, 'driver' AS type, {DRIVER_NAME} AS name, nationality FROM drivers
UNION ALL SELECT 'c:' || constructor_id, 'constructor', full_name, nationality FROM constructors
"""

CAREER_PAGERANK = f"""
WITH {_CAREER_VERTICES_CTE},
scored AS (SELECT src, dst, sum(points) AS weight FROM ({CAREER_EDGES}) GROUP BY ALL HAVING weight > 0),
edges AS (FROM scored UNION ALL SELECT dst, src, weight FROM scored), {_PAGERANK_CTE}
SELECT vertex_type, vertex_id, score FROM vertices JOIN scores USING (id)
"""

CAREER_TRIANGLES = f"""
WITH {_CAREER_VERTICES_CTE}, seats AS ({CAREER_EDGES}),
links AS (
    SELECT src, dst FROM seats UNION SELECT dst, src FROM seats
    UNION SELECT a.src, b.src FROM seats a JOIN seats b USING (constructor_id, season) WHERE a.src <> b.src),
corners AS (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst)
SELECT vertex_type, vertex_id, (SELECT count(*) FROM links WHERE src = id) AS neighbours,
       (SELECT count(*) FROM corners WHERE corner = id) AS triangles
FROM vertices
"""

SHARED_DRIVERS = f"""
WITH seats AS ({CAREER_EDGES})
SELECT a.constructor_id AS constructor_a, b.constructor_id AS constructor_b, count(DISTINCT driver_id) AS driver_count,
       rank() OVER (ORDER BY driver_count DESC) AS pair_rank
FROM seats a JOIN seats b USING (driver_id)
WHERE a.constructor_id < b.constructor_id
GROUP BY a.constructor_id, b.constructor_id
"""

HERITAGE_STORIES = f"""
WITH {_LINKS_CTE},
seats AS (SELECT DISTINCT driver_id AS d, constructor_id AS team FROM ({CAREER_EDGES})),
followers AS (
    SELECT src, dst, x.d FROM links JOIN seats x ON x.team = src JOIN seats y ON y.team = dst AND y.d = x.d)
SELECT 'merger' AS pattern_name, x.src AS a_id, y.src AS b_id, dst AS c_id, NULL::bigint AS d_id
FROM links x JOIN links y USING (dst) WHERE x.src < y.src
UNION ALL SELECT 'revival', x.src, x.dst, NULL, NULL
FROM links x JOIN links y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst
UNION ALL SELECT 'drove_for_both', src, dst, NULL, d FROM followers
UNION ALL SELECT 'left_behind', src, dst, NULL, d
FROM links SEMI JOIN (FROM constructor_links WHERE relationship = 'acquisition') USING (src, dst)
JOIN seats ON team = src ANTI JOIN followers USING (src, dst, d)
UNION ALL SELECT 'drove_for_three', x.src, x.dst, y.dst, x.d
FROM followers x JOIN followers y ON x.dst = y.src AND x.d = y.d WHERE x.src <> y.dst
"""
