-- table_shapes: DuckDB statement of the rows the query returns.
SELECT 'matricula' AS table_name, (SELECT count(*) FROM matricula) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM matricula)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'log_cupo' AS table_name, (SELECT count(*) FROM log_cupo) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM log_cupo)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'ficha_cupo' AS table_name, (SELECT count(*) FROM ficha_cupo) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM ficha_cupo)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'anexo_sede' AS table_name, (SELECT count(*) FROM anexo_sede) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM anexo_sede)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'admi_curso' AS table_name, (SELECT count(*) FROM admi_curso) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM admi_curso)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'codigos_nivel' AS table_name, (SELECT count(*) FROM codigos_nivel) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM codigos_nivel)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'coles' AS table_name, (SELECT count(*) FROM coles) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM coles)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'fusiones' AS table_name, (SELECT count(*) FROM fusiones) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM fusiones)) AS INTEGER) AS n_columns
UNION ALL
SELECT 'oferta_test' AS table_name, (SELECT count(*) FROM oferta_test) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE SELECT * FROM oferta_test)) AS INTEGER) AS n_columns
