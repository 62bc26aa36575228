-- published_log_rows: DuckDB statement of the rows the query returns.
SELECT * FROM log_cupo WHERE cargado_vitrina = 1
