-- school_transfers: moves between schools in order of enrolment dates.
WITH mat AS (
  SELECT sal_run, rbd, cod_ens, cod_gra, cod_region, tipo_dependencia, row_number() OVER () AS ord,
         fecha_incorporacion AS inc_text,
         (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS f_inc, (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS f_ret, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS f_nac
  FROM matricula
),
entries AS (SELECT DISTINCT sal_run, f_inc, rbd FROM mat WHERE sal_run IS NOT NULL AND f_inc IS NOT NULL),
moves AS (SELECT *, lag(rbd) OVER (PARTITION BY sal_run ORDER BY f_inc, rbd) AS origin FROM entries)
SELECT origin AS rbd_origen, rbd AS rbd_destino, count(*) AS traslados, count(DISTINCT sal_run) AS estudiantes,
       min(f_inc) AS primera, max(f_inc) AS ultima
FROM moves WHERE origin <> rbd GROUP BY origin, rbd
