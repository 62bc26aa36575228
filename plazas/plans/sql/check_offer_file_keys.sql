-- check_offer_file_keys: DuckDB statement of the rows the query returns.
SELECT rbd, cod_nivel, cod_curso, count(*) AS n FROM oferta_test GROUP BY ALL HAVING count(*) > 1
