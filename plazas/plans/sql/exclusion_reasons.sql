-- exclusion_reasons: DuckDB statement of the rows the query returns.
WITH mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, row_number() OVER () AS ord,
         fecha_incorporacion AS inc_text,
         (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS f_inc, (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS f_ret, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS f_nac
  FROM matricula
),
lv AS (
  SELECT m.*, k.cod_nivel FROM mat m LEFT JOIN codigos_nivel k ON m.cod_ens = k.cod_ens AND m.cod_gra = k.cod_gra
), st AS (
  SELECT sal_run, rbd, cod_nivel + 1 AS cod_nivel_2019,
    CASE WHEN NOT (f_ret IS NULL AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)) THEN 0
         WHEN NOT COALESCE((2019 - year(f_nac) - CASE WHEN month(f_nac) > 3 OR (month(f_nac) = 3 AND day(f_nac) > 31) THEN 1 ELSE 0 END) >= 4, false) THEN 1
         WHEN NOT COALESCE(cod_nivel >= -1, false) THEN 2 ELSE 3 END AS stage
  FROM lv
), st4 AS (
  SELECT s.sal_run, s.stage + CASE WHEN s.stage = 3 AND EXISTS (
      SELECT 1 FROM (SELECT s2.rbd, COALESCE(f.rbd_principal, s2.rbd) AS rbd_2019 FROM (SELECT DISTINCT rbd FROM matricula) s2 LEFT JOIN fusiones f ON f.rbd = s2.rbd) x JOIN oferta_test o ON o.rbd = x.rbd_2019 AND o.cod_nivel = s.cod_nivel_2019
      WHERE x.rbd = s.rbd) THEN 1 ELSE 0 END AS stage
  FROM st s
)
SELECT sal_run, CASE max(stage) WHEN 0 THEN 'inactivo_o_no_regular' WHEN 1 THEN 'edad' WHEN 2 THEN 'nivel' ELSE 'sin_oferta' END AS motivo
FROM st4 WHERE sal_run IS NOT NULL GROUP BY sal_run HAVING max(stage) < 4
