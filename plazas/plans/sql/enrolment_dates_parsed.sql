-- enrolment_dates_parsed: DuckDB statement of the rows the query returns.
SELECT sal_run, rbd, (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) AS fecha_incorporacion,
       (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) AS fecha_retiro, (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) AS sal_fec_nac
FROM matricula
