-- published_declaration_ids: DuckDB statement of the rows the query returns.
SELECT DISTINCT id_log_cupo FROM log_cupo WHERE cargado_vitrina = 1 AND id_log_cupo IS NOT NULL
