-- merger_chain_resolution: DuckDB statement of the rows the query returns.
WITH RECURSIVE e AS (
  SELECT DISTINCT rbd AS a, rbd_principal AS b FROM fusiones WHERE rbd_principal IS NOT NULL AND rbd_principal <> rbd
), walk(src, node, hops, path) AS (
  SELECT a, b, 1, [a, b] FROM e
  UNION ALL
  SELECT w.src, e.b, w.hops + 1, list_append(w.path, e.b) FROM walk w JOIN e ON w.node = e.a
  WHERE NOT list_contains(w.path, e.b)
), term AS (
  SELECT src, node AS final, min(hops) AS hops FROM walk WHERE node NOT IN (SELECT a FROM e) GROUP BY ALL
)
SELECT src AS rbd, final AS final_rbd, CAST(hops AS INTEGER) AS hops FROM term
UNION ALL
SELECT DISTINCT a, CAST(NULL AS BIGINT), CAST(NULL AS INTEGER) FROM e WHERE a NOT IN (SELECT src FROM term)
