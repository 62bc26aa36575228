-- check_catalogue_keys: DuckDB statement of the rows the query returns.
SELECT cod_ens, cod_gra, CAST(trunc(COALESCE((CASE WHEN regexp_full_match(cod_esp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(cod_esp AS DOUBLE) END), 0)) AS BIGINT) AS cod_esp,
       cod_sede, cod_genero, cod_jor, count(*) AS n
FROM admi_curso GROUP BY ALL HAVING count(*) > 1
