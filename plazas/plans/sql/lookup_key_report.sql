-- lookup_key_report: DuckDB statement of the rows the query returns.
SELECT 'anexo_sede' AS table_name, 'id_anexo' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM (SELECT count(*) AS n FROM anexo_sede GROUP BY id_anexo)
UNION ALL
SELECT 'admi_curso' AS table_name, 'cod_ens,cod_gra,cod_esp,cod_sede,cod_genero,cod_jor' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM (SELECT count(*) AS n FROM admi_curso GROUP BY cod_ens, cod_gra, CAST(trunc(COALESCE((CASE WHEN regexp_full_match(cod_esp, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN CAST(cod_esp AS DOUBLE) END), 0)) AS BIGINT), cod_sede, cod_genero, cod_jor)
UNION ALL
SELECT 'coles' AS table_name, 'rbd' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM (SELECT count(*) AS n FROM coles GROUP BY rbd)
UNION ALL
SELECT 'codigos_nivel' AS table_name, 'cod_ens,cod_gra' AS key_columns, CAST(sum(n) AS BIGINT) AS n_rows, count(*) FILTER (WHERE n > 1) AS repeated_keys FROM (SELECT count(*) AS n FROM codigos_nivel GROUP BY cod_ens, cod_gra)
