-- course_lines_with_campus: DuckDB statement of the rows the query returns.
SELECT l.rbd, l.id_log_cupo, l.id_sede_anexo, CAST(COALESCE(a.n_correlativo, 1) AS BIGINT) AS cod_sede
FROM ficha_cupo l LEFT JOIN anexo_sede a ON l.id_sede_anexo IS NOT DISTINCT FROM a.id_anexo
