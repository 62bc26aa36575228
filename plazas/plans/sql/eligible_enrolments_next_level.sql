-- eligible_enrolments_next_level: DuckDB statement of the rows the query returns.
WITH mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, row_number() OVER () AS ord,
         fecha_incorporacion AS inc_text,
         (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS f_inc, (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS f_ret, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS f_nac
  FROM matricula
),
elig AS (
  SELECT m.*, (2019 - year(m.f_nac) - CASE WHEN month(m.f_nac) > 3 OR (month(m.f_nac) = 3 AND day(m.f_nac) > 31) THEN 1 ELSE 0 END) AS edad, k.cod_nivel, k.cod_nivel + 1 AS cod_nivel_2019
  FROM mat m JOIN codigos_nivel k ON m.cod_ens = k.cod_ens AND m.cod_gra = k.cod_gra
  WHERE m.f_ret IS NULL AND m.cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910) AND (2019 - year(m.f_nac) - CASE WHEN month(m.f_nac) > 3 OR (month(m.f_nac) = 3 AND day(m.f_nac) > 31) THEN 1 ELSE 0 END) >= 4 AND k.cod_nivel >= -1
)
SELECT sal_run, rbd, CAST(edad AS INTEGER) AS edad_2019, cod_nivel, cod_nivel_2019 FROM elig
