WITH RECURSIVE legs AS MATERIALIZED (
    SELECT origin_airport_id AS a, dest_airport_id AS b, min(distance_km) AS km
    FROM routes_clean WHERE origin_airport_id != dest_airport_id GROUP BY ALL
),
-- The shortest walk of each number of legs; no pair needs more legs than there are origins.
walks AS (
    SELECT a, b, 1 AS hops, km FROM legs
    UNION ALL
    SELECT w.a, l.b, w.hops + 1, min(w.km + l.km) FROM walks w JOIN legs l ON l.a = w.b
    WHERE w.hops < (SELECT count(DISTINCT a) FROM legs) GROUP BY ALL
)
SELECT DISTINCT ON (a, b) a AS origin_airport_id, b AS dest_airport_id, hops AS min_legs, km AS distance_km
FROM walks WHERE a != b ORDER BY hops
