-- duplicate_counts: DuckDB statement of the rows the query returns.
SELECT 'matricula' AS table_name, 'sal_run' AS key_columns, (SELECT count(*) FROM matricula) - (SELECT count(*) FROM (SELECT DISTINCT sal_run FROM matricula)) AS duplicates
UNION ALL
SELECT 'matricula' AS table_name, '*' AS key_columns, (SELECT count(*) FROM matricula) - (SELECT count(*) FROM (SELECT DISTINCT * FROM matricula)) AS duplicates
UNION ALL
SELECT 'ficha_cupo' AS table_name, '*' AS key_columns, (SELECT count(*) FROM ficha_cupo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ficha_cupo)) AS duplicates
UNION ALL
SELECT 'log_cupo' AS table_name, '*' AS key_columns, (SELECT count(*) FROM log_cupo) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log_cupo)) AS duplicates
UNION ALL
SELECT 'fusiones' AS table_name, 'rbd' AS key_columns, (SELECT count(*) FROM fusiones) - (SELECT count(*) FROM (SELECT DISTINCT rbd FROM fusiones)) AS duplicates
UNION ALL
SELECT 'oferta_test' AS table_name, 'rbd,cod_nivel' AS key_columns, (SELECT count(*) FROM oferta_test) - (SELECT count(*) FROM (SELECT DISTINCT rbd,cod_nivel FROM oferta_test)) AS duplicates
