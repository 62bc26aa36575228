-- active_regular_enrolments: DuckDB statement of the rows the query returns.
WITH mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, row_number() OVER () AS ord,
         fecha_incorporacion AS inc_text,
         (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS f_inc, (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS f_ret, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS f_nac
  FROM matricula
)
SELECT sal_run, rbd, cod_ens, cod_gra, f_inc AS fecha_incorporacion FROM mat WHERE f_ret IS NULL AND cod_ens IN (10, 110, 310, 410, 510, 610, 710, 810, 910)
