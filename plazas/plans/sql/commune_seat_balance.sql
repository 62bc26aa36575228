-- commune_seat_balance: free seats against students without a guaranteed place.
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
free AS (
  SELECT c.cod_com, o.cod_nivel, greatest(o.seats - (
    SELECT count(*) FROM best b WHERE b.rbd_2019 = o.rbd AND b.cod_nivel_2019 = o.cod_nivel), 0) AS n
  FROM (SELECT rbd, cod_nivel, sum(total_cupos) AS seats FROM oferta_test GROUP BY ALL) o JOIN coles c ON c.rbd = o.rbd
),
seekers AS (
  SELECT * FROM (
    SELECT e.*, row_number() OVER (PARTITION BY sal_run ORDER BY f_inc DESC NULLS LAST, rbd DESC, ord) AS rn
    FROM elig e WHERE sal_run IS NOT NULL AND sal_run NOT IN (SELECT sal_run FROM best WHERE sal_run IS NOT NULL))
  WHERE rn = 1 AND cod_nivel_2019 IN (SELECT cod_nivel FROM oferta_test)
),
both_sides AS (
  SELECT cod_com, cod_nivel, n AS v, 0 AS p FROM free
  UNION ALL SELECT cod_com_rbd, cod_nivel_2019, 0, 1 FROM seekers
)
SELECT cod_com, cod_nivel, CAST(sum(v) AS BIGINT) AS vacantes, CAST(sum(p) AS BIGINT) AS postulantes,
       CAST(sum(v) - sum(p) AS BIGINT) AS saldo
FROM both_sides GROUP BY cod_com, cod_nivel HAVING sum(v) > 0 OR sum(p) > 0
