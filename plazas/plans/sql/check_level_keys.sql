-- check_level_keys: DuckDB statement of the rows the query returns.
SELECT cod_ens, cod_gra, count(*) AS n FROM codigos_nivel GROUP BY ALL HAVING count(*) > 1
