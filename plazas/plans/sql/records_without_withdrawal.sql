-- records_without_withdrawal: DuckDB statement of the rows the query returns.
SELECT sal_run, rbd, fecha_retiro FROM matricula WHERE (CASE WHEN regexp_full_match(fecha_retiro, '\d{4}-\d{1,2}-\d{1,2}') AND year(try_strptime(fecha_retiro, '%Y-%m-%d')) BETWEEN 1677 AND 2262 THEN CAST(try_strptime(fecha_retiro, '%Y-%m-%d') AS DATE) END) IS NULL
