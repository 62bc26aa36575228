-- roster_full_chain: DuckDB statement of the rows the query returns.
WITH RECURSIVE e AS (
  SELECT DISTINCT rbd AS a, rbd_principal AS b FROM fusiones WHERE rbd_principal IS NOT NULL AND rbd_principal <> rbd
), walk(src, node, hops, path) AS (
  SELECT a, b, 1, [a, b] FROM e
  UNION ALL
  SELECT w.src, e.b, w.hops + 1, list_append(w.path, e.b) FROM walk w JOIN e ON w.node = e.a
  WHERE NOT list_contains(w.path, e.b)
), finals AS (
  SELECT DISTINCT src, node AS final FROM walk WHERE node NOT IN (SELECT a FROM e)
), mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, row_number() OVER () AS ord,
         fecha_incorporacion AS inc_text,
         (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS f_inc, (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS f_ret, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS f_nac
  FROM matricula
),
elig AS (
  SELECT m.*, (2019 - year(m.f_nac) - CASE WHEN month(m.f_nac) > 3 OR (month(m.f_nac) = 3 AND day(m.f_nac) > 31) THEN 1 ELSE 0 END) AS edad, k.cod_nivel, k.cod_nivel + 1 AS cod_nivel_2019
  FROM mat m JOIN codigos_nivel k ON m.cod_ens = k.cod_ens AND m.cod_gra = k.cod_gra
  WHERE m.f_ret IS NULL AND m.cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910) AND (2019 - year(m.f_nac) - CASE WHEN month(m.f_nac) > 3 OR (month(m.f_nac) = 3 AND day(m.f_nac) > 31) THEN 1 ELSE 0 END) >= 4 AND k.cod_nivel >= -1
),
tgt AS (
  SELECT el.*, COALESCE(f.final, el.rbd) AS rbd_2019 FROM elig el LEFT JOIN finals f ON el.rbd = f.src
),
cands AS (
  SELECT t.* FROM tgt t
  WHERE EXISTS (SELECT 1 FROM oferta_test p WHERE p.rbd = t.rbd_2019 AND p.cod_nivel = t.cod_nivel_2019)
),
best AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY sal_run ORDER BY f_inc DESC NULLS LAST, rbd_2019 DESC, ord) AS rn
    FROM cands c) WHERE rn = 1
)
SELECT sal_run, rbd_2019, cod_nivel_2019 FROM best
