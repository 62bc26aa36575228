-- check_annex_keys: DuckDB statement of the rows the query returns.
SELECT id_anexo, count(*) AS n FROM anexo_sede GROUP BY id_anexo HAVING count(*) > 1
