-- shareable_roster: per student, the first step in which ten or more share the values.
WITH mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, gen_alu, cod_com_rbd, row_number() OVER () AS ord,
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
  SELECT e.*, COALESCE(f.rbd_principal, e.rbd) AS rbd_2019
  FROM elig e LEFT JOIN fusiones f ON e.rbd = f.rbd
),
cands AS (
  SELECT t.* FROM tgt t
  WHERE EXISTS (SELECT 1 FROM oferta_test p WHERE p.rbd = t.rbd_2019 AND p.cod_nivel = t.cod_nivel_2019)
),
best AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY sal_run ORDER BY f_inc DESC NULLS LAST, rbd_2019 DESC, ord) AS rn
    FROM cands c) WHERE rn = 1
),
left_0 AS (SELECT * FROM best),
size_1 AS (SELECT *, count(*) OVER (PARTITION BY cod_com_rbd, cod_nivel_2019, gen_alu) AS n_1 FROM left_0),
left_1 AS (SELECT * FROM size_1 WHERE n_1 < 10),
size_2 AS (SELECT *, count(*) OVER (PARTITION BY cod_region, cod_nivel_2019, gen_alu) AS n_2 FROM left_1),
left_2 AS (SELECT * FROM size_2 WHERE n_2 < 10),
size_3 AS (SELECT *, count(*) OVER (PARTITION BY cod_region, cod_nivel_2019) AS n_3 FROM left_2),
left_3 AS (SELECT * FROM size_3 WHERE n_3 < 10),
size_4 AS (SELECT *, count(*) OVER (PARTITION BY cod_nivel_2019) AS n_4 FROM left_3),
left_4 AS (SELECT * FROM size_4 WHERE n_4 < 10)
SELECT 1 AS paso, cod_com_rbd, NULL AS cod_region, cod_nivel_2019, gen_alu, count(*) AS estudiantes FROM size_1 WHERE n_1 >= 10 GROUP BY cod_com_rbd, cod_nivel_2019, gen_alu
UNION ALL
SELECT 2 AS paso, NULL AS cod_com_rbd, cod_region, cod_nivel_2019, gen_alu, count(*) AS estudiantes FROM size_2 WHERE n_2 >= 10 GROUP BY cod_region, cod_nivel_2019, gen_alu
UNION ALL
SELECT 3 AS paso, NULL AS cod_com_rbd, cod_region, cod_nivel_2019, NULL AS gen_alu, count(*) AS estudiantes FROM size_3 WHERE n_3 >= 10 GROUP BY cod_region, cod_nivel_2019
UNION ALL
SELECT 4 AS paso, NULL AS cod_com_rbd, NULL AS cod_region, cod_nivel_2019, NULL AS gen_alu, count(*) AS estudiantes FROM size_4 WHERE n_4 >= 10 GROUP BY cod_nivel_2019
