-- published_course_lines: DuckDB statement of the rows the query returns.
SELECT * FROM ficha_cupo
WHERE id_log_cupo IN (SELECT id_log_cupo FROM log_cupo WHERE cargado_vitrina = 1 AND id_log_cupo IS NOT NULL)
