-- enrolment_date_quarantine: DuckDB statement of the rows the query returns.
SELECT sal_run, rbd, 'fecha_incorporacion' AS columna, fecha_incorporacion AS valor FROM matricula WHERE fecha_incorporacion IS NOT NULL AND trim(fecha_incorporacion) <> '' AND (CASE WHEN regexp_full_match(fecha_incorporacion, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_incorporacion, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_incorporacion, '%Y-%m-%d') AS DATE) END) IS NULL
UNION ALL
SELECT sal_run, rbd, 'fecha_retiro' AS columna, fecha_retiro AS valor FROM matricula WHERE fecha_retiro IS NOT NULL AND trim(fecha_retiro) <> '' AND (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) IS NULL
UNION ALL
SELECT sal_run, rbd, 'sal_fec_nac' AS columna, sal_fec_nac AS valor FROM matricula WHERE sal_fec_nac IS NOT NULL AND trim(sal_fec_nac) <> '' AND (CASE WHEN regexp_full_match(sal_fec_nac, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(sal_fec_nac, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(sal_fec_nac, '%Y-%m-%d') AS DATE) END) IS NULL
